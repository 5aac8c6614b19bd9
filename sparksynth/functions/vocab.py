"""Locale packs: the vocabularies and formats one locale uses.

Large vocabularies (given names, family names, streets, cities, words) are not
stored; they are the products of two short syllable lists, so a name is built
from two draws. Short fixed lists (titles, states, legal forms, month names)
are written out below. All domains are reserved names (RFC 2606 / RFC 6761).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LocalePack:
    code: str
    given_heads: tuple[str, ...]
    given_tails: tuple[str, ...]
    family_heads: tuple[str, ...]
    family_tails: tuple[str, ...]
    prefixes: tuple[str, ...]
    suffixes: tuple[str, ...]
    street_heads: tuple[str, ...]
    street_tails: tuple[str, ...]
    street_suffixes: tuple[str, ...]
    city_heads: tuple[str, ...]
    city_tails: tuple[str, ...]
    states: tuple[tuple[str, str], ...]
    country: tuple[str, str]
    company_suffixes: tuple[str, ...]
    job_heads: tuple[str, ...]
    job_tails: tuple[str, ...]
    job_joiner: str
    word_heads: tuple[str, ...]
    word_tails: tuple[str, ...]
    email_domains: tuple[str, ...]
    month_names: tuple[str, ...]
    day_names: tuple[str, ...]
    phone_formats: tuple[str, ...]
    iban_country: str
    plate_formats: tuple[str, ...]
    # Address layout: "us" = "<no> <street> <suffix>", "de" = "<street><suffix> <no>",
    # "fr" = "<no>, <suffix> <street>", "es" = "<suffix> <street>, <no>".
    address_style: str = "us"
    and_word: str = "and"


EN_US = LocalePack(
    code="en_US",
    given_heads=("Al", "Ben", "Car", "Dar", "Ed", "Fin", "Gil", "Hal", "Jas", "Ken",
                 "Lor", "Mel", "Nat", "Os", "Per", "Ros", "Sam", "Tor", "Val", "Wil"),
    given_tails=("a", "an", "en", "er", "ie", "in", "is", "on", "or", "y", "ette", "ley", "ric", "ton"),
    family_heads=("Ash", "Black", "Brook", "Clay", "Dun", "East", "Fair", "Gold", "Hart", "Kings",
                  "Lang", "Mor", "North", "Red", "Stan", "Thorn", "Wal", "West", "Whit", "Wood"),
    family_tails=("bury", "by", "croft", "er", "field", "ford", "ham", "ley", "man", "more",
                  "ridge", "son", "ton", "well"),
    # Titles and name suffixes used by en_US names.
    prefixes=("Mr.", "Mrs.", "Ms.", "Miss", "Dr."),
    suffixes=("Jr.", "Sr.", "II", "III", "IV", "MD", "PhD", "DDS"),
    street_heads=("Birch", "Cedar", "Cherry", "Elm", "Hickory", "Hill", "Lake", "Maple", "Mill", "Oak",
                  "Park", "Pine", "River", "Spring", "Sunset", "Valley", "Walnut", "Willow"),
    street_tails=("", "brook", "crest", "dale", "field", "ridge", "view", "wood"),
    street_suffixes=("Street", "Avenue", "Road", "Lane", "Drive", "Court", "Way", "Place",
                     "Terrace", "Boulevard"),
    city_heads=("Spring", "River", "Green", "Oak", "Lake", "Maple", "Fair", "Mill", "Pine", "Cedar",
                "Elm", "Bright"),
    city_tails=("field", "ville", "ton", "port", "wood", "dale", "view", "burg", "mont", "haven"),
    # The 50 US states with their postal abbreviations.
    states=(("Alabama", "AL"), ("Alaska", "AK"), ("Arizona", "AZ"), ("Arkansas", "AR"),
            ("California", "CA"), ("Colorado", "CO"), ("Connecticut", "CT"), ("Delaware", "DE"),
            ("Florida", "FL"), ("Georgia", "GA"), ("Hawaii", "HI"), ("Idaho", "ID"),
            ("Illinois", "IL"), ("Indiana", "IN"), ("Iowa", "IA"), ("Kansas", "KS"),
            ("Kentucky", "KY"), ("Louisiana", "LA"), ("Maine", "ME"), ("Maryland", "MD"),
            ("Massachusetts", "MA"), ("Michigan", "MI"), ("Minnesota", "MN"), ("Mississippi", "MS"),
            ("Missouri", "MO"), ("Montana", "MT"), ("Nebraska", "NE"), ("Nevada", "NV"),
            ("New Hampshire", "NH"), ("New Jersey", "NJ"), ("New Mexico", "NM"), ("New York", "NY"),
            ("North Carolina", "NC"), ("North Dakota", "ND"), ("Ohio", "OH"), ("Oklahoma", "OK"),
            ("Oregon", "OR"), ("Pennsylvania", "PA"), ("Rhode Island", "RI"), ("South Carolina", "SC"),
            ("South Dakota", "SD"), ("Tennessee", "TN"), ("Texas", "TX"), ("Utah", "UT"),
            ("Vermont", "VT"), ("Virginia", "VA"), ("Washington", "WA"), ("West Virginia", "WV"),
            ("Wisconsin", "WI"), ("Wyoming", "WY")),
    country=("United States", "US"),
    company_suffixes=("Inc", "LLC", "Ltd", "Group", "PLC"),
    job_heads=("Accounting", "Civil", "Data", "Design", "Energy", "Field", "Health", "Marketing",
               "Network", "Product", "Quality", "Research", "Sales", "Software", "Systems", "Tax"),
    job_tails=("analyst", "architect", "consultant", "coordinator", "engineer", "manager", "officer",
               "specialist", "technician", "planner"),
    job_joiner=" ",
    word_heads=("ad", "am", "con", "do", "el", "et", "ip", "lo", "mo", "ni", "pa", "qui", "ra", "rem",
                "sec", "sit", "su", "tur", "ve", "vo"),
    word_tails=("", "a", "am", "em", "es", "is", "it", "or", "um", "us"),
    email_domains=("example.com", "example.org", "example.net", "mail.example", "inbox.example",
                   "post.example"),
    month_names=("January", "February", "March", "April", "May", "June", "July", "August",
                 "September", "October", "November", "December"),
    day_names=("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"),
    # Phone layouts: '#' is a digit.
    # International and national notation of ITU-T E.123, and a number with an extension.
    phone_formats=("+1 ### ### ####", "(###) ### ####", "(###) ### #### x###"),
    iban_country="GB",
    plate_formats=("### ???", "???-####", "#??-###", "??# ###"),
    address_style="us",
)

DE_DE = LocalePack(
    code="de_DE",
    given_heads=("Ann", "Bert", "Dör", "Eck", "Fried", "Gün", "Hein", "Jür", "Kla", "Lie",
                 "Mar", "Nor", "Ott", "Rü", "Sieg", "Ul", "Wal", "Wil"),
    given_tails=("a", "e", "el", "en", "er", "gard", "hild", "i", "ke", "mut", "rich", "run"),
    family_heads=("Bau", "Berg", "Brau", "Eich", "Fisch", "Gro", "Hoff", "Kel", "Kö", "Lang",
                  "Mül", "Neu", "Schä", "Schmi", "Stein", "Web", "Wolf", "Zim"),
    family_tails=("bach", "berger", "dt", "er", "feld", "hof", "horn", "ler", "mann", "ner",
                  "stätter", "ter"),
    # Forms of address and degrees used by de_DE names.
    prefixes=("Herr", "Frau", "Dr.", "Prof."),
    suffixes=("B.Sc.", "M.Sc.", "MBA", "B.A."),
    street_heads=("Ahorn", "Birken", "Blumen", "Buchen", "Eichen", "Garten", "Kirch", "Linden",
                  "Markt", "Mühlen", "Rosen", "Schul", "Tannen", "Wiesen"),
    street_tails=("", "feld", "hof", "tal"),
    street_suffixes=("straße", "weg", "gasse", "allee", "platz", "ring"),
    city_heads=("Ober", "Unter", "Neu", "Alt", "Hoch", "Tal", "Stein", "Wald", "Rosen", "Linden"),
    city_tails=("burg", "dorf", "hausen", "heim", "stadt", "feld", "bach", "au"),
    # The 16 German states with their usual two-letter codes.
    states=(("Baden-Württemberg", "BW"), ("Bayern", "BY"), ("Berlin", "BE"), ("Brandenburg", "BB"),
            ("Bremen", "HB"), ("Hamburg", "HH"), ("Hessen", "HE"), ("Mecklenburg-Vorpommern", "MV"),
            ("Niedersachsen", "NI"), ("Nordrhein-Westfalen", "NW"), ("Rheinland-Pfalz", "RP"),
            ("Saarland", "SL"), ("Sachsen", "SN"), ("Sachsen-Anhalt", "ST"),
            ("Schleswig-Holstein", "SH"), ("Thüringen", "TH")),
    country=("Deutschland", "DE"),
    company_suffixes=("GmbH", "AG", "KG", "GbR", "OHG"),
    job_heads=("Bau", "Daten", "Finanz", "Labor", "Lager", "Markt", "Netz", "Personal", "Software",
               "Vertriebs"),
    job_tails=("berater", "ingenieur", "leiter", "techniker", "referent", "planer"),
    job_joiner="",
    word_heads=("al", "bö", "den", "ein", "fa", "ge", "hal", "ko", "lä", "mer", "no", "rü", "sa",
                "tö", "ul", "ver", "wa", "ze"),
    word_tails=("", "be", "de", "en", "er", "ig", "lich", "ne", "ung"),
    email_domains=("example.com", "example.org", "example.net", "web.example", "post.example",
                   "mail.example"),
    month_names=("Januar", "Februar", "März", "April", "Mai", "Juni", "Juli", "August",
                 "September", "Oktober", "November", "Dezember"),
    day_names=("Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag", "Sonntag"),
    phone_formats=("+49 ### #######", "0## #######"),
    iban_country="DE",
    plate_formats=("??-?? ####", "?-?? ###", "??? ?? ##"),
    address_style="de",
    and_word="&",
)

FR_FR = LocalePack(
    code="fr_FR",
    given_heads=("Ad", "Bé", "Cé", "Dé", "Él", "Fé", "Gé", "Hé", "Jé", "Lé", "Ma", "Né", "Oc", "Pé",
                 "Ré", "Sé", "Thé", "Vé"),
    given_tails=("a", "ane", "ette", "ie", "in", "ine", "ise", "lie", "on", "ric", "rine", "ry"),
    family_heads=("Bel", "Bon", "Char", "Du", "Fon", "Gar", "Lam", "Le", "Mar", "Mo", "Per", "Ri",
                  "Roux", "Sa", "Tes", "Val", "Ver", "Vi"),
    family_tails=("and", "aud", "bert", "chard", "court", "eau", "et", "ier", "in", "lot", "mont",
                  "nier"),
    # Forms of address and name suffixes used by fr_FR names.
    prefixes=("M.", "Mme", "Mlle", "Dr"),
    suffixes=("fils", "père"),
    street_heads=("Bois", "Champs", "Château", "Église", "Fontaine", "Gare", "Lilas", "Moulin",
                  "Paix", "Pont", "Roses", "Tilleuls"),
    street_tails=("",),
    street_suffixes=("rue du", "avenue du", "boulevard du", "place du", "chemin du", "allée du",
                     "impasse du"),
    city_heads=("Saint-", "Mont", "Beau", "Ville", "Roche", "Val", "Font", "Bourg"),
    city_tails=("ac", "fort", "lieu", "mont", "neuve", "ville", "bois", "cœur"),
    # The 13 regions of metropolitan France, each with a two-letter code.
    states=(("Auvergne-Rhône-Alpes", "AR"), ("Bourgogne-Franche-Comté", "BF"), ("Bretagne", "BR"),
            ("Centre-Val de Loire", "CV"), ("Corse", "CO"), ("Grand Est", "GE"),
            ("Hauts-de-France", "HF"), ("Île-de-France", "IF"), ("Normandie", "NO"),
            ("Nouvelle-Aquitaine", "NA"), ("Occitanie", "OC"), ("Pays de la Loire", "PL"),
            ("Provence-Alpes-Côte d'Azur", "PA")),
    country=("France", "FR"),
    company_suffixes=("SA", "SARL", "SAS", "EURL"),
    job_heads=("Analyste", "Chargé", "Chef", "Conseiller", "Ingénieur", "Responsable", "Technicien"),
    job_tails=("commercial", "de projet", "financier", "logistique", "qualité", "réseau",
               "de production"),
    job_joiner=" ",
    word_heads=("a", "bé", "ce", "dé", "é", "fa", "gu", "la", "mè", "no", "pa", "qué", "ré", "sa",
                "té", "u", "vi"),
    word_tails=("", "ce", "le", "ment", "nt", "re", "se", "te", "ux"),
    email_domains=("example.com", "example.org", "example.net", "courriel.example", "poste.example",
                   "mail.example"),
    month_names=("janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
                 "septembre", "octobre", "novembre", "décembre"),
    day_names=("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"),
    phone_formats=("+33 # ## ## ## ##", "0# ## ## ## ##"),
    iban_country="FR",
    plate_formats=("??-###-??", "### ?? ##"),
    address_style="fr",
    and_word="et",
)

ES_ES = LocalePack(
    code="es_ES",
    given_heads=("Al", "Bea", "Car", "Dol", "Es", "Fer", "Gua", "Ig", "Jua", "Lu", "Mar", "Nie",
                 "Pi", "Ra", "Ser", "To", "Va", "Xi"),
    given_tails=("a", "ada", "ela", "ia", "ino", "io", "ita", "ña", "o", "on", "uel", "ura"),
    family_heads=("Cas", "Del", "Es", "Fer", "Gar", "Her", "Ibá", "Lo", "Mar", "Mu", "Nú", "Or",
                  "Pé", "Ro", "San", "To", "Vá", "Zú"),
    family_tails=("ado", "ales", "ano", "ares", "ero", "ez", "illa", "iño", "ño", "ón", "ura", "za"),
    # Forms of address and name suffixes used by es_ES names.
    prefixes=("Sr.", "Sra.", "Srta.", "Dr.", "Dra."),
    suffixes=("hijo", "padre"),
    street_heads=("Alcalá", "Cervantes", "Colón", "España", "Goya", "Mayor", "Olivos", "Paz", "Real",
                  "Rosales", "Sol", "Toledo"),
    street_tails=("",),
    street_suffixes=("Calle", "Avenida", "Paseo", "Plaza", "Camino", "Ronda", "Vía"),
    city_heads=("Villa", "Torre", "Val", "Monte", "Puerto", "Río", "Alba", "Castro"),
    city_tails=(" Alta", " Blanca", " del Mar", " de Lobos", " Mayor", " Nueva", " Real", " Verde"),
    # The 17 autonomous communities of Spain, each with a two-letter code.
    states=(("Andalucía", "AN"), ("Aragón", "AR"), ("Asturias", "AS"), ("Islas Baleares", "IB"),
            ("Canarias", "CN"), ("Cantabria", "CB"), ("Castilla y León", "CL"),
            ("Castilla-La Mancha", "CM"), ("Cataluña", "CT"), ("Comunidad Valenciana", "VC"),
            ("Extremadura", "EX"), ("Galicia", "GA"), ("Madrid", "MD"), ("Murcia", "MC"),
            ("Navarra", "NC"), ("País Vasco", "PV"), ("La Rioja", "RI")),
    country=("España", "ES"),
    company_suffixes=("S.A.", "S.L.", "S.L.L.", "S.Coop."),
    job_heads=("Analista", "Asesor", "Consultor", "Director", "Ingeniero", "Jefe", "Técnico"),
    job_tails=("comercial", "de calidad", "de datos", "financiero", "de sistemas", "de ventas",
               "logístico"),
    job_joiner=" ",
    word_heads=("a", "ba", "ca", "de", "e", "fa", "ga", "ha", "la", "ma", "ña", "pa", "que", "ra",
                "sa", "ta", "vi"),
    word_tails=("", "da", "do", "ma", "na", "no", "ra", "ro", "ción"),
    email_domains=("example.com", "example.org", "example.net", "correo.example", "buzon.example",
                   "mail.example"),
    month_names=("enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
                 "septiembre", "octubre", "noviembre", "diciembre"),
    day_names=("lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo"),
    phone_formats=("+34 9## ### ###", "9## ### ###"),
    iban_country="ES",
    plate_formats=("#### ???", "####-???"),
    address_style="es",
    and_word="y",
)

LOCALES: dict[str, LocalePack] = {p.code: p for p in (EN_US, DE_DE, FR_FR, ES_ES)}
DEFAULT_LOCALE = "en_US"

# Countries offered by the country / country_code generators.
COUNTRIES = (("Argentina", "AR"), ("Australia", "AU"), ("Austria", "AT"), ("Belgium", "BE"),
             ("Brazil", "BR"), ("Canada", "CA"), ("Chile", "CL"), ("Denmark", "DK"),
             ("Finland", "FI"), ("France", "FR"), ("Germany", "DE"), ("Greece", "GR"),
             ("India", "IN"), ("Ireland", "IE"), ("Italy", "IT"), ("Japan", "JP"),
             ("Mexico", "MX"), ("Netherlands", "NL"), ("New Zealand", "NZ"), ("Norway", "NO"),
             ("Poland", "PL"), ("Portugal", "PT"), ("Spain", "ES"), ("Sweden", "SE"),
             ("Switzerland", "CH"), ("United Kingdom", "GB"), ("United States", "US"))

# ISO 4217 codes offered by currency_code.
CURRENCY_CODES = ("AUD", "BRL", "CAD", "CHF", "CNY", "CZK", "DKK", "EUR", "GBP", "HKD", "HUF",
                  "INR", "JPY", "KRW", "MXN", "NOK", "NZD", "PLN", "SEK", "SGD", "TRY", "USD",
                  "ZAR")

# IANA time-zone names offered by timezone.
TIMEZONES = ("Africa/Cairo", "Africa/Johannesburg", "Africa/Lagos", "America/Chicago",
             "America/Denver", "America/Los_Angeles", "America/Mexico_City", "America/New_York",
             "America/Sao_Paulo", "America/Toronto", "Asia/Dubai", "Asia/Kolkata", "Asia/Shanghai",
             "Asia/Singapore", "Asia/Tokyo", "Australia/Sydney", "Europe/Berlin", "Europe/Lisbon",
             "Europe/London", "Europe/Madrid", "Europe/Paris", "Europe/Rome", "Europe/Stockholm",
             "Pacific/Auckland")

# Colour names offered by color_name.
COLOR_NAMES = ("amber", "aqua", "azure", "beige", "black", "blue", "brown", "coral", "crimson",
               "cyan", "gold", "gray", "green", "indigo", "ivory", "jade", "khaki", "lavender",
               "lime", "magenta", "maroon", "navy", "olive", "orange", "orchid", "pink", "plum",
               "purple", "red", "salmon", "silver", "tan", "teal", "turquoise", "violet", "white",
               "yellow")

# File extensions with their MIME types, used by file_name, file_extension and mime_type.
FILE_TYPES = (("csv", "text/csv"), ("doc", "application/msword"), ("gif", "image/gif"),
              ("html", "text/html"), ("jpg", "image/jpeg"), ("json", "application/json"),
              ("mp3", "audio/mpeg"), ("mp4", "video/mp4"), ("pdf", "application/pdf"),
              ("png", "image/png"), ("ppt", "application/vnd.ms-powerpoint"), ("txt", "text/plain"),
              ("wav", "audio/x-wav"), ("webm", "video/webm"), ("xls", "application/vnd.ms-excel"),
              ("xml", "application/xml"), ("zip", "application/zip"))

# Parts of catch phrases: what is promised, what for, and what it does for whom.
PROMISES = ("Cleaner", "Friendlier", "Honest", "Lighter", "Quicker", "Quieter", "Simpler", "Sturdier", "Warmer", "Wiser")
PROMISED = ("bicycles", "bread", "deliveries", "gardens", "invoices", "kitchens", "letters", "repairs", "roofs", "tickets")
PROMISED_TO = ("for every street", "for small towns", "from the first day", "made nearby", "without the wait")

# Browser and platform parts of user agents.
UA_PLATFORMS = ("Windows NT 10.0; Win64; x64", "Macintosh; Intel Mac OS X 10_15_7", "X11; Linux x86_64",
                "iPhone; CPU iPhone OS 17_0 like Mac OS X", "Linux; Android 14")
URL_SCHEMES = ("http", "https")
HOST_ZONES = ("example", "example.com", "example.net", "example.org", "test")

# Card layouts: (name, issuer prefixes, total length including the check digit).
CARD_LAYOUTS = (("visa16", ("4",), 16), ("visa13", ("4",), 13), ("visa19", ("4",), 19),
                ("mastercard", ("51", "52", "53", "54", "55"), 16), ("amex", ("34", "37"), 15),
                ("discover", ("6011", "65"), 16), ("jcb", ("3528", "3589"), 16),
                ("diners", ("300", "305", "36"), 14))

# IBAN account layouts per country: the BBAN as '#' digits and '?' letters (ISO 13616 lengths).
IBAN_LAYOUTS = {"GB": "????##############", "DE": "##################",
                "FR": "#######################", "ES": "####################",
                "NL": "????##########"}


def pack(locale: str | None) -> LocalePack:
    """The pack of a supported locale; an unsupported one is an error."""
    code = DEFAULT_LOCALE if locale is None else locale
    if code not in LOCALES:
        raise ValueError(f"unsupported locale {locale!r}; supported: {sorted(LOCALES)}")
    return LOCALES[code]
