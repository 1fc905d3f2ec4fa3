"""Labeling functions that vote on candidate spans: 1 for PII, -1 for non-PII, 0 to abstain. All run in the JVM.

No labeler is assumed to be accurate. Their weights for each PII kind are learned from how often they agree.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "alice ana anna anne antonio carlos carmen claire daniel david elena emily emma hans isabel james jane jean "
    "jennifer john jose josé juan julia klaus laura linda lucas luis maria marie mary maría michael michel paul "
    "peter petra pierre robert sabine sarah sophie stefan susan thomas william"
)
_FAMILY_NAMES = (
    "becker bernard brown davis doe dubois dupont durand fernandez fernández fischer garcia garcía gonzalez "
    "gonzález johnson jones lopez lópez martin martinez martínez meyer miller moreau müller perez petit pérez "
    "rodriguez rodríguez sanchez schmidt schneider smith sánchez taylor wagner weber williams wilson"
)
# Capitalized words that are not part of a person's name: titles, function words, places and organizations.
_NAME_STOPWORDS = (
    "a all an and ask bank call city company contact dear der die dr el frau hello herr hi in inc la le les "
    "license los ltd madame monsieur mr mrs ms new north of prof road san señor señora south street the united "
    "university"
)
_STREET_WORDS = (
    "avenida avenue boulevard calle court drive lane place road rue square street way"
)
_MAIL_HOSTS = "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo"
_ROLE_ACCOUNTS = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
_IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Keywords that appear shortly before a span: positive ones per PII kind, then negative ones shared by all kinds.
_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel e-mail email kontakt mail write",
    "ip": "address client connected from host ip login",
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "phone": "appelez call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone",
    "iban": "account compte cuenta iban konto transfer",
    "national_id": "security social ssn taxpayer",
    "birth_date": "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    "address": "address adresse deliver dirección habite lives living ship vive wohnt",
    "name": "dear dr frau herr madame monsieur mr mrs ms name nom nombre patient prof señor señora signed",
}
_NEGATIVE_KEYWORDS = "build copyright invoice isbn order published release released revision serial sku tracking version"

# (positive, negative) regex pairs for each PII kind, matched against the lowercased span.
_LAYOUT_PATTERNS = {
    "email": (
        r"\.[a-z]{2,}$|dot\W+[a-z]{2,}$",
        r"\.(?:png|jpe?g|gif|svg|js|css|[0-9]+)$",
    ),
    "ip": (
        r"^[0-9a-f]{4}:.*:",
        r"^[0-9]\.[0-9]{1,2}\.[0-9]{1,2}\.|^[0-9]{1,2}:[0-9]{2}:",
    ),
    "card": (r"^[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4}", r"([0-9])(?:[ -]?\1){7}"),
    "phone": (
        r"^\+|^\([0-9]+\)|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$|^0[1-9]",
        r"^[12][09][0-9]{2}\W|000\W?000$",
    ),
    "iban": (r"^\w{4}(?: \w{4}){3}", r"^[a-z]{2}[0-9]{2}[a-z ]{8}"),
    "address": (r"^[0-9]{1,4},? \w+ \w+|^\D+ [0-9]+$", r"^(?:19|20)[0-9]{2}\b|^0"),
    "name": (r" \w\. ", r"\w{16}| \w{2}$"),
}
_GAZETTEER_PATTERNS = {
    "email": (
        rf"(?:@|at\W+){_regex_alternation(_MAIL_HOSTS)}\b",
        rf"^{_regex_alternation(_ROLE_ACCOUNTS)}\b",
    ),
    "ip": (
        r"^2[0-9a-f]{3}:",
        r"^(?:0|10|127|169\.254|192\.168|255)\.|^fe80:|^2001:db8:",
    ),
    "card": (r"^(?:4|5[1-5]|2[2-7]|3[04-8]|6[025])", r"^[01789]"),
    "phone": (r"^\+(?:1|33|34|44|49|52)", r"^(?:\+1 ?)?\(?8(?:00|88|77|66)\b"),
    "iban": (rf"^{_regex_alternation(_IBAN_COUNTRIES)}", r"^(?:aa|q[m-z]|x[a-z]|zz)"),
    "address": (
        rf"\b{_regex_alternation(_STREET_WORDS)}\b|(?:straße|strasse|weg) ",
        r"\b(?:january|march|june|inc|ltd|all)\b",
    ),
    "name": (
        rf"^{_regex_alternation(_GIVEN_NAMES)}\b",
        rf"^{_regex_alternation(_NAME_STOPWORDS)} | {_regex_alternation(_NAME_STOPWORDS)}$",
    ),
}


def _has(text: Column, pattern: str) -> Column:
    return F.lower(text).rlike(f"(?U){pattern}")


def _vote_by_kind(
    span: Column, text: Column, patterns: Mapping[str, tuple[str, str]]
) -> Column:
    """Vote -1 if the text matches the kind's negative pattern, else 1 if it matches the positive one, else 0."""
    vote = F.lit(0)
    for kind, (positive_pattern, negative_pattern) in patterns.items():
        kind_vote = (
            F.when(_has(text, negative_pattern), -1)
            .when(_has(text, positive_pattern), 1)
            .otherwise(0)
        )
        vote = F.when(span["kind"] == kind, kind_vote).otherwise(vote)
    return vote


def _preceding_keyword_pattern(keywords: str) -> str:
    return rf"\b{_regex_alternation(keywords)}\b(?:\W+[^\W0-9]+){{0,2}}\W*$"


def check(span: Column) -> Column:
    """Vote on checksum or range validation. Abstain on valid dates, since most dates are not birth dates."""
    return (
        F.when(~span["is_valid"], -1)
        .when(span["is_valid"] & (span["kind"] != "birth_date"), 1)
        .otherwise(0)
    )


def layout(span: Column) -> Column:
    """Vote using regexes for each kind's typical formats and common false positives."""
    return _vote_by_kind(span, span["value"], _LAYOUT_PATTERNS)


def gazetteer(span: Column) -> Column:
    """Vote using lists of given names, street words, mail hosts, card issuers, countries and known non-PII values."""
    return _vote_by_kind(span, span["value"], _GAZETTEER_PATTERNS)


def family_name(span: Column) -> Column:
    """Vote 1 for name spans that end in a known family name."""
    return (
        (span["kind"] == "name")
        & _has(span["value"], rf"\b{_regex_alternation(_FAMILY_NAMES)}$")
    ).cast("int")


def context(span: Column) -> Column:
    """Vote based on keywords in the three words before the span."""
    patterns = {
        kind: (
            _preceding_keyword_pattern(keywords),
            _preceding_keyword_pattern(_NEGATIVE_KEYWORDS),
        )
        for kind, keywords in _CONTEXT_KEYWORDS.items()
    }
    return _vote_by_kind(span, span["before"], patterns)


def owner(span: Column) -> Column:
    """Vote -1 if a unit or currency follows the span, else 1 if a possessive appears shortly before it."""
    is_quantity = _has(span["after"], r"^ ?(?:[%€$]|(?:bytes|eur|kg|km|ms|usd)\b)")
    has_possessive = _has(
        span["before"],
        r"\b(?:her|his|mein|meine|mi|mon|my|our|their|your)\b(?:\W+\w+){1,3}\W*$",
    )
    return F.when(is_quantity, -1).when(has_possessive, 1).otherwise(0)


LABELERS: tuple[Callable[[Column], Column], ...] = (
    check,
    layout,
    gazetteer,
    family_name,
    context,
    owner,
)


def votes(span: Column) -> Column:
    """Return an array with each labeler's vote on the candidate, in ``LABELERS`` order."""
    return F.array(*(labeler(span) for labeler in LABELERS))
