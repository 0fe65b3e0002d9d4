"""Replace personal numbers and dates in texts by pseudonyms of the same format.

Each value is permuted by a keyed Feistel network within its format: a card
number becomes another valid card number, a date another date.  The same value
always gets the same pseudonym, so it stays linked across documents, and the
key's holder could undo the permutation.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_DIGITS, _LOWER, _UPPER, _HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
# 400 years of the calendar from the first day on: 189 * 773 days.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)

EMAIL = r"[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
IP_ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
# A card number is written in one piece or in the groups that are printed on cards.
_GROUPS = r"[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
CARD = rf"(?<![0-9])(?:[0-9]{{13,19}}|(?<![0-9][ -])(?:{_GROUPS})(?![ -][0-9]))(?![0-9])"
DATE = r"(?<![0-9-])(?:1[89]|2[01])[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
# Access keys and hexadecimal secrets name a person's account.
ACCESS_KEY = r"\bAKIA[0-9A-Z]{16}\b"
_LABEL = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\x22']? {0,2}[=:] {0,2}[\x22']?"
SECRET = rf"(?=[0-9A-Fa-f]{{16}})(?<={_LABEL})[0-9A-Fa-f]{{16,}}\b"
# A secret may begin like a card number.
_ALL = "|".join([EMAIL, DATE, SOCIAL_SECURITY, PHONE, SECRET, CARD, IP_ADDRESS, ACCESS_KEY])


def _random(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number of 48 bits."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _permute_characters(value: Column, key: str, alphabets: list[str]) -> Column:
    """Shift every character within its alphabet; others stay in place.

    The halves take turns: one is shifted by amounts that depend on the other.
    """

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        def character(c: Column, at: Column) -> Column:
            result = c
            for letters in alphabets:
                found = F.instr(F.lit(letters), c)
                moved = (found - 1 + _random(key, turn, at, other)) % len(letters) + 1
                result = F.when(found > 0, F.substring(F.lit(letters), moved.cast("int"), F.lit(1))).otherwise(result)
            return result

        return F.array_join(F.transform(F.split(half, ""), character), "")

    middle = (F.length(value) / 2).cast("int")
    start = F.struct(
        F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda halves, turn: F.struct(halves.b.alias("a"), shifted(halves.a, halves.b, turn).alias("b")),
        lambda halves: F.concat(halves.a, halves.b))


def _permute_number(value: Column, key: str, left: int, right: int) -> Column:
    """Permute the numbers from 0 to left * right - 1."""
    start = F.struct((value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))

    def turn(pair: Column, round_: Column) -> Column:
        a = (pair.a + _random(key, round_, F.lit("a"), pair.b)) % left
        # b moves by the new a.
        return F.transform(F.array(a), lambda new: F.struct(
            new.alias("a"), ((pair.b + _random(key, round_, F.lit("b"), new)) % right).alias("b")))[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda pair: pair.a * right + pair.b)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Digit sum of the Luhn check; ``doubled`` is 0 if the last digit is."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 != doubled, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.when(d.cast("int") > 4, 1).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _in_format(found: Column, digits: Column) -> Column:
    """Put digits where ``found`` has its own."""
    return F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when(
        c.rlike("[0-9]"),
        F.substring(digits, F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1)),
    ).otherwise(c)), "")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself if it is not valid."""

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    digits = F.regexp_replace(found, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = F.transform(F.array(_permute_characters(body, key, [_DIGITS])), lambda new: _in_format(
        found, F.concat(new, ((10 - _luhn_sum(new, 0) % 10) % 10).cast("string"))))[0]
    octets = F.split(found, r"\.")
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda a, b: a * 256 + b.cast("long"))
    new_address = F.transform(F.array(_permute_number(address, key, 1 << 16, 1 << 16)), lambda n: F.concat_ws(
        ".", *[(F.shiftright(n, shift) % 256).cast("string") for shift in (24, 16, 8, 0)]))[0]
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date"))
    new_date = F.date_add(F.lit(_FIRST_DAY).cast("date"), _permute_number(day, key, *_DAYS).cast("int")).cast("string")
    secret = (
        F.when(~found.rlike("[A-F]"), _permute_characters(found, key, [_HEX]))
        .when(~found.rlike("[a-f]"), _permute_characters(found, key, [_HEX.upper()]))
        .otherwise(_permute_characters(found, key, [_DIGITS, _HEX[10:], _HEX[10:].upper()]))
    )
    name = F.substring_index(found, "@", 1)
    # The country code of a phone number stays.
    prefix = F.regexp_extract(found, r"^(\+[0-9]{1,3}(?=[ .(-]))?", 0)
    rest = F.substring(found, F.length(prefix) + 1, F.length(found))
    return (
        F.when(found.contains("@"), F.concat(
            _permute_characters(name, key, [_DIGITS, _LOWER, _UPPER]), F.lit("@"), F.substring_index(found, "@", -1)))
        .when(found.startswith("AKIA"), F.concat(
            F.lit("AKIA"), _permute_characters(F.substring(found, 5, 16), key, [_DIGITS + _UPPER])))
        .when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$"), new_address)
        .when(found.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.coalesce(new_date, found))
        .when(found.rlike("^[0-9A-Fa-f]+$") & (found.rlike("[A-Fa-f]") | (F.length(found) > 19)), secret)
        .when(F.length(digits).between(13, 19), F.when(_luhn_sum(digits, 1) % 10 == 0, card).otherwise(found))
        .otherwise(F.concat(prefix, _in_format(rest, _permute_characters(F.regexp_replace(rest, "[^0-9]", ""), key, [_DIGITS]))))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace every personal value in ``text`` and add how many were replaced.

    Found are e-mail addresses (the domain stays), phone and social security
    numbers, card numbers with a valid check digit, IPv4 addresses, dates from
    1800 to 2199 that exist, access keys, and hexadecimal secrets behind a
    label such as ``password=`` or ``api_key: ``.  All other text stays as it
    is.  Null texts stay null with a count of 0, and an empty table stays empty.
    Repeated rows stay equal.  ``key`` is the secret of the permutation: whoever
    has it can undo the pseudonyms.  A column that is already named ``count``
    is replaced.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    found = F.regexp_extract_all(text, F.lit(_ALL), F.lit(0))
    between = F.split(text, _ALL, -1)
    rows = docs.withColumn(count, F.transform(found, lambda value: F.struct(
        value.alias("old"), F.coalesce(pseudonym(value, key), value).alias("new"))))
    rows = rows.withColumn(text, F.when(F.size(count) > 0, F.array_join(F.flatten(F.zip_with(
        between, F.col(count), lambda gap, value: F.array(gap, F.coalesce(value.new, F.lit(""))))), "")).otherwise(F.col(text)))
    replaced = F.filter(F.col(count), lambda value: value.new != value.old)
    return rows.withColumn(count, F.coalesce(F.size(replaced), F.lit(0)).cast("long")).withColumn(
        count, F.greatest(F.col(count), F.lit(0)))
