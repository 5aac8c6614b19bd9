"""URL filters: listed hosts and paths first, then a weighted vocabulary of strict and soft terms."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In English, German, French and Spanish as addresses spell them, by topic: sex, gambling, medicines, loans, copied software.
#: One of these as a whole word is enough to reject a URL.
STRICT = tuple("""
    porn porno pornos pornstar pornstars pornofilm pornofilme pornovideos xxx xrated hentai camgirl camgirls camsex sexcam sexcams
    sexchat sextape sextapes sexshow sexshows sexfilme sexvideos sextreff sexkontakte blowjob blowjobs handjob handjobs cumshot
    cumshots creampie gangbang gangbangs bukkake milf milfs deepthroat upskirt upskirts slut sluts slutty whore whores boobs cunt
    cunts fuck fucks fucked fucking fucker escorts callgirl callgirls ficken titten fotze fotzen muschi nutte nutten hure huren
    schlampe schlampen salope salopes pute putes putas branlette partouze follando tetas culos mamadas
    onlinecasino onlinecasinos freespins sportwetten wettbonus tragaperras tragamonedas
    viagra cialis levitra kamagra potenzmittel
    paydayloan paydayloans minicreditos
    warez keygen keygens crackz serialz nulled
""".split())
#: Several different ones together reject it; alone they also occur in harmless addresses. Forms joined by / count as one.
SOFT = tuple("""
    sex/sexe/sexo sexy/sexiest erotic/erotica/erotik/erotisch/erotique/erotiques/erotico/eroticos/eroticas
    nude/nudes/naked/nackt/nackte/nue/nues/desnuda/desnudas hottie/hotties babe/babes horny/geil/geile/cachondas
    stripper/strippers/striptease fetish/fetishes/fetisch bdsm/bondage anal orgasm/orgasms orgy/orgies/orgie
    swinger/swingers/libertin/libertine/libertines escort hookup/hookups dating flirt/flirten pussy/pussies/chatte tits/titties
    uncensored/unzensiert casino/casinos/kasino/kasinos poker roulette blackjack baccarat bingo jackpot/jackpots
    lotto/lottery/lotteries/lotterie/loterie/loteria tipster/tipsters
    bet/bets/betting/bettor/wager/wagers/wagering/wette/wetten/parier/apuesta/apuestas/apostar
    gamble/gambler/gamblers/gambling/gluecksspiel/gluecksspiele bookie/bookies/bookmaker/bookmakers/sportsbook/sportsbooks
    pill/pills/pille/pillen/pilule/pilules/pastilla/pastillas meds rezeptfrei
    xanax/tramadol/oxycontin/vicodin/sildenafil/tadalafil/phentermine steroid/steroids/steroide penis/potenz enlargement
    replica/replicas/replika/replikas/replique/repliques rolex/vuitton/gucci payday schufafrei crack/cracks/cracked
    torrent/torrents pirated/piratebay
""".split())
#: Soft terms that most often occur in harmless addresses, also together. They weigh less.
EVERYDAY = tuple("""
    adult/adults hot/hottest/heiss/heisse/chaude/chaudes/caliente/calientes girl/girls/chicas amateur/amateurs/amateure
    mature/matures/reife cam/cams/webcam/webcams affair/affairs/seitensprung single/singles rencontre/rencontres citas
    slot/slots/spielautomat/spielautomaten spin/spins odds
    win/wins/winner/winners/winning/gewinn/gewinne/gewinnen/gagner/gagnant/gagnants/ganar/ganador bonus/bonuses/boni/bono/bonos
    cheap/cheapest/billig/billige/barato/baratos/barata/baratas fake/fakes/counterfeit/knockoff/knockoffs
    loan/loans/kredit/kredite/pret/prets/prestamo/prestamos instant/sofort cash/bargeld/dinero serial/serials activator
    leaked/leaks free/gratis/gratuit/gratuits/gratuite/gratuites/kostenlos/kostenlose download/downloads/telecharger/descargar
""".split())
#: What names made of several words are padded with. These let the others be seen and don't count.
PADDING = tuple("online live best top real super mega world club zone hub shop store site web video videos movie movies tube game games "
                "sport sports chat my the for now today "
                "pharmacy pharmacies apotheke pharmacie farmacia".split())
#: An address is rejected from this weight on: by two soft terms, by one and an everyday one, or by four everyday ones.
LEAST_WEIGHT = 4
SOFT_WEIGHT = 3
EVERYDAY_WEIGHT = 1


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def listed(url_host: Column, url_path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null. A rule also fits all subdomains of its host, and all
    paths that begin with its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        of, slash, start = rule.partition("/")
        fits = ((url_host == of) | url_host.endswith("." + of)) & url_path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@lru_cache(4)
def _terms(strict: tuple[str, ...], soft: tuple[str, ...], everyday: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, terms in ((None, PADDING), (2, everyday), (1, soft), (0, strict)):
        for term in terms:
            for form in term.split("/"):
                found.add_word(form, (form, term, kind))
    found.make_automaton()
    return found


def count_terms(url: str | None, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT,
                everyday: tuple[str, ...] = EVERYDAY) -> tuple[int, int, int]:
    """How many different strict and soft terms a URL has, everyday ones included, and the weight of the soft ones. Terms
    count as words of their own or in words made up of terms alone: ``freebets`` has two, ``essex`` none."""
    text, hits = (url or "").lower(), (set(), set(), set())
    reached: dict[int, tuple] = {}  # the terms that fill a word from its start up to here
    for end, (form, term, kind) in _terms(strict, soft, everyday).iter(text):
        start = end - len(form) + 1
        before = () if not text[start - 1 : start].isalpha() else reached.get(start)
        if before is None or end + 1 in reached:  # the longest last word comes first
            continue
        reached[end + 1] = (*before, (term, kind))
        if not text[end + 1 : end + 2].isalpha():
            for found, of in reached[end + 1]:
                if of is not None:
                    hits[of].add(found)
    return len(hits[0]), len(hits[1]) + len(hits[2]), SOFT_WEIGHT * len(hits[1]) + EVERYDAY_WEIGHT * len(hits[2])


def term_counts(url: Column, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT, everyday: tuple[str, ...] = EVERYDAY) -> Column:
    """A struct of ``strict`` and ``soft``, the different terms found in each URL, and the soft ones' ``weight``; a null URL has none."""
    return F.pandas_udf(lambda urls: pd.DataFrame([count_terms(u, strict, soft, everyday) for u in urls], columns=["strict", "soft", "weight"]),
                        "strict int, soft int, weight int")(url)


def verdict(rule: Column, terms: Column, rules: dict[str, str], least_weight: int = LEAST_WEIGHT) -> Column:
    """``allow`` or ``block``: the fitting rule's verdict, or else ``block`` for one strict term or several soft ones of enough weight."""
    by_rule = F.lit(None).cast("string")
    for name, says in rules.items():
        by_rule = F.when(rule == name, says).otherwise(by_rule)
    return F.coalesce(by_rule, F.when((terms["strict"] > 0) | (terms["weight"] >= least_weight), "block").otherwise("allow"))
