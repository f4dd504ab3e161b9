"""Patterns, gazetteers and context keywords used by the PII labelers.

All patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching time
linear and stack depth constant on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Common given names and family names of English, French, German and Spanish speakers.
GIVEN_NAMES = """
    alice ana andrew anna antonio barbara bob camille carlos carmen charles christopher claire
    daniel david elena elizabeth emily emma hans isabel james jane javier jean jennifer jessica john
    jose joseph juan julia karen klaus laura linda luis maria marie mark mary matthew michael
    patricia paul peter pierre richard robert sarah sophie stefan susan thomas ursula william
"""
FAMILY_NAMES = """
    anderson becker bernard brown clark davis doe dubois dupont durand fernandez fischer garcia
    gonzalez harris hernandez jackson johnson jones lee lopez martin martinez meyer miller moore
    moreau müller perez rodriguez sanchez schmidt schneider smith taylor thompson wagner weber white
    williams wilson
"""

# Words that precede a name, and capitalized words that are not part of one.
TITLES = "mr mrs ms miss dr prof herr frau monsieur madame señor señora"
NAME_CUES = (
    "dear hi hello name author signed contact call ask patient regards sincerely"
)
NOT_NAMES = """
    the this all new united general public license licensed creative commons copyright rights
    reserved privacy policy terms software foundation university company street avenue road
"""

MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo"
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"

# Context words indicating that a span does not refer to a person.
IMPERSONAL_BEFORE = (
    "version build release isbn issn doi order invoice serial sku commit hash sha"
)
IMPERSONAL_AFTER = "bytes kb mb gb ms seconds usd eur inc ltd gmbh corp license"
PERSONAL_AFTER = "said says wrote lives born aged cvv cvc exp expires ext"


def any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def any_word(words: str) -> str:
    """Build a case-insensitive, whole-word pattern that matches any of the given words."""
    return rf"(?iu)(?<!\p{{L}}){any_of(words)}(?!\p{{L}})"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def weight_digit(char: Column, index: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(split(reverse(_digits(value)), ""), weight_digit)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return length(_digits(value)).between(14, 19) & passes_luhn


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum.

    With its first four characters moved to the end, the number must equal 1 modulo 97.
    """

    def update_remainder(acc: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (acc * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _matches_or_null(pattern: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(pattern), True)


@dataclass(frozen=True)
class SpanPattern:
    """Detection rules for one kind of PII span.

    Candidates are the leftmost non-overlapping matches of ``pattern``. ``check`` returns whether a
    value is well-formed, or null if inconclusive. ``listed`` and ``harmless`` are gazetteer
    patterns for likely PII and benign values, respectively. ``cues`` are context keywords that
    precede this kind. For a ``base`` kind, a candidate is a span if and only if it passes
    ``check``. ``needs`` is a prefilter: every match contains it, so texts without it are skipped.
    By default, a digit is required.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    listed: str
    harmless: str
    cues: str
    base: bool = False
    needs: str | None = None


_NEVER_MATCH = "(?!)"
_NUMBER_START = r"(?=[0-9(])(?<![\w.+-])"

SPAN_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        listed=f"(?i)@{any_of(MAIL_PROVIDERS)}",
        harmless=f"(?i)^{any_of(ROLE_MAILBOXES)}@",
        cues="email e-mail mail mailto contact write correo courriel",
        base=True,
        needs="@",
    ),
    SpanPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _matches(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"),
        listed=_NEVER_MATCH,
        harmless=r"^(?:0|10|127|192\.168|255)\.",
        cues="ip address host client login connected",
        base=True,
    ),
    SpanPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        listed="^(?:3[4-8]|4|5[1-5]|6011|65)",
        harmless="^(?:4111.?1111|4242.?4242|5555.?5555)",
        cues="card credit debit visa mastercard amex carte karte tarjeta",
        base=True,
    ),
    SpanPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(10, 15),
        listed=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
        harmless=r"^\+1\D*8(?:00|66|77|88)",
        cues="phone telephone tel call mobile cell fax telefon teléfono téléphone",
        base=True,
    ),
    SpanPattern(
        "local_phone",
        _NUMBER_START
        + r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        _matches_or_null(r"^\([2-9]|^[2-9]..([.-])...\1"),
        listed=_NEVER_MATCH,
        harmless=r"^\(?8(?:00|66|77|88)",
        cues="phone telephone tel call mobile cell fax telefon teléfono téléphone",
    ),
    SpanPattern(
        "national_id",
        _NUMBER_START + r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        listed=_NEVER_MATCH,
        harmless=_NEVER_MATCH,
        cues="ssn social security taxpayer id",
    ),
    SpanPattern(
        "account",
        _NUMBER_START
        + r"(?:(?<![0-9] )[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19}+)(?![\w-])",
        _matches_or_null(r"^(?:[0-9]{4}\D?){4}$"),
        listed=_NEVER_MATCH,
        harmless="^(?:19|20)[0-9]{2}[01][0-9][0-3][0-9](?:[0-9]{6})?$",
        cues="account card passport licence routing konto compte cuenta",
    ),
    SpanPattern(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _is_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
        harmless=_NEVER_MATCH,
        cues="iban account bank transfer konto compte cuenta",
    ),
    SpanPattern(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        lambda value: when(
            value.rlike("^[0-9-]+$|^[a-z]+[_-][a-z]+[_-][a-z]+[_-]"), False
        ),
        listed="^(?:AIza|AKIA|ASIA|eyJ|gh[opsu]_|glpat-|hf_|[ps]k[_-]|xox[abp]-)",
        harmless="(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        cues="token key apikey secret password passwd pwd bearer auth credential",
    ),
    SpanPattern(
        "birth_date",
        _NUMBER_START
        + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?![\w-])",
        lambda value: when(~value.rlike("^(?:19|20)..-|[./](?:19|20)..$"), False),
        listed=_NEVER_MATCH,
        harmless=_NEVER_MATCH,
        cues="born birth birthday dob geboren né née nacido nacida",
    ),
    SpanPattern(
        "address",
        _NUMBER_START
        + rf"[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {any_of(STREET_TYPES)}\b",
        _matches_or_null("^[1-9]"),
        listed=" (?:Avenue|Boulevard|Lane|Road|Street)$",
        harmless=_NEVER_MATCH,
        cues="address lives live living resides ship deliver home",
    ),
    SpanPattern(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!{any_word(f'{TITLES} {NAME_CUES}')})"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\.)?(?:[ -]\p{Lu}\p{Ll}++){1,2}",
        _matches_or_null(r" \p{Lu}\. "),
        listed=f"(?iu)^{any_of(GIVEN_NAMES)} | {any_of(FAMILY_NAMES)}$",
        harmless=any_word(NOT_NAMES),
        cues=f"{TITLES} {NAME_CUES}",
        needs=" ",
    ),
)
