"""The kinds of personal data: how candidates are found, and what each labeler knows about them.

Patterns use possessive repeats and start only where a run begins. They find what their plain forms would,
but in linear time and without recursion, however long a run of letters or digits is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PatternLabeler:
    """A labeling function that votes positive if ``in_favour`` matches and negative if ``against`` matches."""

    in_favour: str | None = None
    against: str | None = None


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    A text is searched for ``pattern`` only if it contains ``mark``, or a digit when ``mark`` is unset.
    A match of a *base* kind is PII if and only if it passes ``check``. For other kinds, ``check`` is one vote
    alongside ``form`` and ``gazetteer``, which match the span, and ``cues``, the keywords that may precede it.
    """

    name: str
    pattern: str
    is_base: bool = False
    mark: str | None = None
    check: Callable[[Column], Column] | None = None
    form: PatternLabeler = PatternLabeler()
    gazetteer: PatternLabeler = PatternLabeler()
    cues: str = ""


def any_of(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(_split_characters(F.reverse(_extract_digits(value))), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = F.conv(character, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(_split_characters(rotated), F.lit(0), update_remainder) == 1


# Gazetteers for English, German, French and Spanish text.
_MAIL_DOMAINS = any_of("com org net edu gov io de fr es uk")
_FILE_SUFFIXES = any_of("png jpg jpeg gif svg js css")
_CALLING_CODES = any_of("1 7 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91")
_IBAN_COUNTRIES = any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
_KEY_PREFIXES = any_of("AKIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-")
_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora"
_STREET_TYPES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Way"
_INSTITUTIONS = "University College Institute Company Corporation Inc Ltd Foundation License Airport Park County"
_GIVEN_NAMES = any_of(
    """Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David Elena Elizabeth
    Emily Emma Francisco Hans Isabelle James Jane Jean Jennifer John José Joseph Juan Julia Jürgen Klaus Laura
    Linda Luis Manuel Maria María Marie Mary Michael Michel Monika Nathalie Patricia Paul Peter Philippe Pierre
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
)
# Keywords indicating that the following number or code is not PII.
NON_PII_CUES = "version build release order invoice isbn sku serial tracking commit checksum hash md5 sha1 sha256"

_CAPITALIZED = r"\p{Lu}\p{Ll}++"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
        mark="@",
        form=PatternLabeler(r"\.[A-Za-z]{2,}+$", r"\.[0-9]++$"),
        gazetteer=PatternLabeler(rf"\.{_MAIL_DOMAINS}$", rf"\.{_FILE_SUFFIXES}$"),
        cues="mail email contact write courriel correo",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_base=True,
        check=_has_valid_octets,
        form=PatternLabeler(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$", r"\b0[0-9]"),
        gazetteer=PatternLabeler(against=r"^(?:0|10|127|192\.168|255)\."),
        cues="ip address host client server from",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        is_base=True,
        check=_passes_luhn,
        form=PatternLabeler(r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}$"),
        gazetteer=PatternLabeler(r"^(?:4|5[1-5]|3[47]|6011|65)", r"^[01789]"),
        cues="card visa mastercard amex karte carte tarjeta",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_base=True,
        mark="+",
        check=lambda value: F.length(_extract_digits(value)).between(9, 15),
        form=PatternLabeler(r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){2,5}$"),
        gazetteer=PatternLabeler(rf"^\+{_CALLING_CODES}", r"^\+0"),
        cues="phone tel call mobile fax telefon téléphone teléfono",
    ),
    PiiKind(
        "localphone",
        r"[(0-9](?<![\w+(].)[0-9]{1,4}+\)?(?:[ .-][0-9]{2,8}+){1,4}+",
        form=PatternLabeler(
            r"^(?:\([2-9]\d\d\) \d{3}-\d{4}|[2-9]\d\d([.-])\d{3}\1\d{4}|0\d(?:\.\d\d){4})$",
            r"^.{0,7}$",
        ),
        gazetteer=PatternLabeler(against=r"^\(?8(?:00|33|44|55|66|77|88)\b"),
        cues="phone tel call mobile fax telefon téléphone teléfono",
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        cues="ssn security",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}+)?(?!\w)",
        check=_passes_mod_97,
        gazetteer=PatternLabeler(f"^{_IBAN_COUNTRIES}"),
        cues="iban account bank konto compte cuenta",
    ),
    PiiKind(
        "account",
        r"[0-9](?:[ -]?[0-9]){7,}+",
        form=PatternLabeler(against=r"^.{28}"),
        cues="account acct card passport konto compte cuenta",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]++",
        form=PatternLabeler(
            r"^(?=.*?[a-z][A-Z])(?=.*?[A-Za-z][0-9]++[A-Za-z]).{24}",
            r"^[A-Za-z]++(?:[_-][a-z]++){2}",
        ),
        gazetteer=PatternLabeler(f"^{_KEY_PREFIXES}"),
        cues="token key apikey secret password bearer passwort contraseña",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_of(_TITLES)} ){_CAPITALIZED} {_CAPITALIZED}(?! {_CAPITALIZED})",
        mark=" ",
        form=PatternLabeler(against=r"^(\S++) \1$"),
        gazetteer=PatternLabeler(
            f"^{_GIVEN_NAMES} ", f" {any_of(_STREET_TYPES + ' ' + _INSTITUTIONS)}$"
        ),
        cues=f"{_TITLES} name dear signed regards sincerely nom nombre",
    ),
    PiiKind(
        "address",
        rf"[1-9](?<![\w.,-].)[0-9]{{0,4}}+(?: {_CAPITALIZED}){{2,4}}+",
        gazetteer=PatternLabeler(f" {any_of(_STREET_TYPES)}$"),
        cues="address lives living resides adresse dirección",
    ),
)
