"""Personal data in texts replaced by pseudonyms that keep its format.

Card, phone, bank account and social security numbers, IP addresses and dates are checked first,
then sent through a keyed permutation of all values of their kind: a Feistel network
over a pair of numbers, with SHA-256 as its round function. The result is a valid
value of the same kind, written the same way. Since it is a permutation under one
key, equal values stay equal across documents and different ones stay different.
E-mail addresses become addresses made from a keyed hash, and credentials, which have
no use in a text, become a keyed tag. Everything runs as column functions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import let
from aerolake.sources.tables import read_table

#: Setting that holds the secret key. Runs under one key link equal values across tables; without it each run draws its own.
KEY_CONF = "spark.aerolake.pseudonym.key"
ROUNDS = 10

# Between the groups of a number there may be a few signs, as where a text has symbols after each word.
_GAP = r"[^\w\n]{0,8}"
# What tells a secret from a word of prose: a digit, a sign that words lack, or a capital inside.
_MIXED = r"(?=[^\s\"']*?(?:[0-9_@#$%^&*+=]|[a-z][A-Z]))"
_QUOTED = r"(?:\"[^\"\n]{6,}+\"|'[^'\n]{6,}+')"
_HEX = "[0-9a-fA-F]{1,4}"
PATTERNS = {
    "credential": r"\bAKIA[0-9A-Z]{16}\b"
    r"|\b(?:gh[a-z]_|github_pat_)(?=\w*?[0-9])\w{16,}+"
    rf"|\b(?i:authorization)[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?(?i:bearer|basic)\s{{1,3}}{_MIXED}[^\s\"']{{6,}}+[\"']?"
    r"|(?:(?<![\w\"'])[\"'])?\b\w*(?i:password|passwd|secret|token|api[_-]?key)\w{0,40}+[\"']?\s{0,3}"
    rf"(?:[=:]\s{{0,3}}{_QUOTED}|=\s{{0,3}}[^\s\"]{{6,}}+\"?|:\s{{0,3}}{_MIXED}[^\s\"]{{6,}}+\"?)"
    r"|\b[0-9a-fA-F]{32,}+\b",
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "ipv6": rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}"
    rf"|(?=[0-9a-fA-F]{{0,3}}[0-9])[0-9a-fA-F]{{3,4}}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])",
    "iban": r"\b[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
    "date": r"(?<![\d./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?(?<cut>[./])\d\d?\k<cut>(?:19|20)\d\d)(?![/-]?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "phone": rf"\+1{_GAP}\d{{3}}{_GAP}\d{{3}}{_GAP}\d{{4}}(?!\d)"
    r"|\+[2-9]\d{0,2}(?:[ ().-]{0,3}\d){8,12}(?!\d)"
    r"|(?<![\d-])(?:1[-. ])?(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}(?![\d-])",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{6}\k<gap>\d{5}))(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A sign that every pattern needs; texts without one are left as they are at once.
HINT = "[0-9@=:]|AKIA"


def _number(key: str, *parts: Column) -> Column:
    """A keyed pseudorandom number below 2^60."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, lefts: Column, rights: Column, kind: str, key: str | Column) -> Column:
    """The pair ``left, right`` under a keyed permutation of all pairs below ``lefts, rights``.

    Each round adds to one half a number that depends on the other half only, so it
    can be undone, whatever the round function does.
    """

    def turn(pair: Column, number: Column) -> Column:
        even = number % 2 == 0
        shift = _number(key, F.lit(kind), lefts, rights, number, F.when(even, pair["left"]).otherwise(pair["right"]))
        return let(
            shift,
            lambda s: F.struct(
                F.when(even, pair["left"]).otherwise((pair["left"] + s % lefts) % lefts).alias("left"),
                F.when(even, (pair["right"] + s % rights) % rights).otherwise(pair["right"]).alias("right"),
            ),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _power(count: Column) -> Column:
    return F.rpad(F.lit("1"), count + 1, "0").cast("long")


def permuted_digits(digits: Column, kind: str, key: str | Column) -> Column:
    """Text of 2 to 36 digits as other digits of the same number."""
    return let(
        F.length(digits),
        lambda n: let(
            permuted(
                F.substr(digits, F.lit(1), (n / 2).cast("int")).cast("long"),
                F.substr(digits, (n / 2).cast("int") + 1).cast("long"),
                _power((n / 2).cast("int")),
                _power(n - (n / 2).cast("int")),
                kind,
                key,
            ),
            lambda p: F.concat(
                F.lpad(p["left"].cast("string"), (n / 2).cast("int"), "0"),
                F.lpad(p["right"].cast("string"), n - (n / 2).cast("int"), "0"),
            ),
        ),
    )


def _luhn(digits: Column, first_doubled: int) -> Column:
    """Luhn sum modulo 10; counting from the right, every second digit from ``first_doubled`` on is doubled."""
    reverse = F.split(F.reverse(digits), "(?!^)(?!$)")
    values = F.transform(
        reverse,
        lambda d, i: F.when(i % 2 == first_doubled, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(
            d.cast("int")
        ),
    )
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10


def _written_as(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(
        F.split(found, "(?!^)(?!$)"),
        start,
        lambda out, sign: F.when(
            sign.between("0", "9"),
            F.struct(F.concat(out["text"], F.substr(digits, out["next"], F.lit(1))).alias("text"), (out["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(out["text"], sign).alias("text"), out["next"].alias("next"))),
        lambda out: out["text"],
    )


def _card(found: Column, digits: Column, key: str | Column) -> Column:
    """The first digit, which names the kind of card, stays; the check digit is worked out anew."""
    inner = permuted_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), "card", key)
    fresh = let(
        F.concat(F.left(digits, F.lit(1)), inner),
        lambda body: F.concat(body, ((10 - _luhn(body, 0)) % 10).cast("string")),
    )
    return F.when(_luhn(digits, 1) == 0, _written_as(found, fresh)).otherwise(found)


def _phone(found: Column, digits: Column, key: str | Column) -> Column:
    """The last nine digits change; the country code and what else precedes them stay."""
    kept = F.length(digits) - 9
    return _written_as(found, F.concat(F.left(digits, kept), permuted_digits(F.right(digits, F.lit(9)), "phone", key)))


def _ip(found: Column, key: str | Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))

    def written(pair: Column) -> Column:
        numbers = [F.floor(pair["left"] / 256), pair["left"] % 256, F.floor(pair["right"] / 256), pair["right"] % 256]
        return F.concat_ws(".", *[n.cast("int").cast("string") for n in numbers])

    return let(
        parts,
        lambda p: F.when(F.array_max(p) > 255, found).otherwise(
            let(permuted(p[0] * 256 + p[1], p[2] * 256 + p[3], F.lit(65536), F.lit(65536), "ip", key), written)
        ),
    )


def _ipv6(found: Column, key: str | Column) -> Column:
    """The network, the first half, and the host are permuted each; all eight groups are written out."""

    def groups(text: Column) -> Column:
        return F.filter(F.split(F.coalesce(text, F.lit("")), ":"), lambda g: g != "")

    sides = F.split(found, "::")
    first, last = groups(F.get(sides, F.lit(0))), groups(F.get(sides, F.lit(1)))
    missing = F.greatest(8 - F.size(first) - F.size(last), F.lit(0))
    numbers = F.transform(F.concat(first, F.array_repeat(F.lit("0"), missing), last), lambda g: F.conv(g, 16, 10).cast("long"))

    def half(parts: Column, at: int, kind: str) -> Column:
        left, right = (F.get(parts, F.lit(k)) * 65536 + F.get(parts, F.lit(k + 1)) for k in (at, at + 2))
        return let(
            permuted(left, right, F.lit(1 << 32), F.lit(1 << 32), kind, key),
            lambda p: F.concat_ws(
                ":", *[F.lower(F.hex(n)) for v in (p["left"], p["right"]) for n in (F.shiftright(v, 16), v % 65536)]
            ),
        )

    return let(
        numbers,
        lambda n: F.when(F.size(n) != 8, found).otherwise(F.concat_ws(":", half(n, 0, "network"), half(n, 4, "host"))),
    )


def _mod97(text: Column) -> Column:
    """The remainder by 97 of a text of digits and capitals, which count as 10 to 35."""
    return F.aggregate(
        F.split(text, "(?!^)(?!$)"),
        F.lit(0),
        lambda rest, sign: F.when(sign <= "9", (rest * 10 + F.ascii(sign) - 48) % 97).otherwise((rest * 100 + F.ascii(sign) - 55) % 97),
    )


def _iban(found: Column, digits: Column, key: str | Column) -> Column:
    """Country and letters stay; the account's digits change, and the check digits are worked out anew."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    country, account = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))
    valid = _mod97(F.concat(account, F.left(plain, F.lit(4)))) == 1

    def written(fresh: Column) -> Column:
        check = 98 - _mod97(F.concat(_written_as(account, fresh), country, F.lit("00")))
        return _written_as(found, F.concat(F.lpad(check.cast("string"), 2, "0"), fresh))

    enough = F.length(digits) >= 4
    return F.when(valid & enough, let(permuted_digits(F.substr(digits, F.lit(3)), "iban", key), written)).otherwise(found)


def _ssn(found: Column, digits: Column, key: str | Column) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = (F.substring(digits, a, n).cast("int") for a, n in ((1, 3), (4, 2), (6, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)

    def written(pair: Column) -> Column:
        area = pair["left"] + F.when(pair["left"] >= 665, 2).otherwise(1)
        return F.format_string(
            "%03d-%02d-%04d", area, (F.floor(pair["right"] / 9999) + 1).cast("long"), (pair["right"] % 9999 + 1).cast("long")
        )

    pair = permuted(place, (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), "ssn", key)
    return F.when(valid, let(pair, written)).otherwise(found)


def _date(found: Column, key: str | Column) -> Column:
    """Days of 1900 to 2099 among themselves: 73,049 days, which are 17 times 4,297.

    Of dates with the year last, those with points name the day first and those with
    slashes the month, unless only the other reading is a date.
    """
    day_first = F.when(found.contains("."), F.lit("d.M.yyyy")).otherwise(F.lit("d/M/yyyy"))
    month_first = F.when(found.contains("."), F.lit("M.d.yyyy")).otherwise(F.lit("M/d/yyyy"))
    usual, other = (F.when(found.contains("."), a).otherwise(b) for a, b in ((day_first, month_first), (month_first, day_first)))
    layouts = F.when(found.contains("-"), F.array(F.lit("yyyy-MM-dd"))).otherwise(F.array(usual, other))
    first = F.lit("1900-01-01").cast("date")
    readings = F.filter(
        F.transform(layouts, lambda l: F.struct(l.alias("layout"), F.try_to_timestamp(found, l).cast("date").alias("day"))),
        lambda r: r["day"].isNotNull(),
    )

    def replaced(reading: Column) -> Column:
        day = F.datediff(reading["day"], first)
        pair = permuted(F.floor(day / 4297), day % 4297, F.lit(17), F.lit(4297), "date", key)
        fresh = let(pair, lambda p: F.date_add(first, (p["left"] * 4297 + p["right"]).cast("int")))
        padded = F.when(found.rlike(r"^\d\d.\d\d."), F.regexp_replace(reading["layout"], "([dM])(?![dM])", "$1$1"))
        return F.call_function("date_format", fresh, F.coalesce(padded, reading["layout"]))

    return let(readings, lambda r: F.when(F.size(r) == 0, found).otherwise(let(F.get(r, F.lit(0)), replaced)))


def _letters(value: Column, kind: str, count: int, key: str | Column) -> Column:
    """Letters from a keyed hash of ``value``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value), 256)
    return F.translate(F.substring(digest, 1, count), "0123456789", "ghijklmnop")


def _email(found: Column, key: str | Column) -> Column:
    lowered = F.lower(found)
    site = F.substring_index(lowered, "@", -1)
    return F.concat(_letters(lowered, "email", 14, key), F.lit("@"), _letters(site, "site", 8, key), F.lit(".example"))


def pseudonym(found: Column, key: str | Column) -> Column:
    """What stands for one match of ``ANY``; a number that is not valid stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    whole = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    return (
        F.when(whole["credential"], F.concat(F.lit("<credential:"), _letters(found, "credential", 10, key), F.lit(">")))
        .when(whole["email"], _email(found, key))
        .when(whole["ip"], _ip(found, key))
        .when(whole["ipv6"], _ipv6(found, key))
        .when(whole["iban"], let(digits, lambda d: _iban(found, d, key)))
        .when(whole["date"], _date(found, key))
        .when(whole["ssn"], let(digits, lambda d: _ssn(found, d, key)))
        .when(whole["phone"], let(digits, lambda d: _phone(found, d, key)))
        .otherwise(let(digits, lambda d: _card(found, d, key)))
    )


def pseudonymised(text: Column, key: str | Column) -> Column:
    """``text`` with all personal data replaced; a null stays null."""
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    replaced = F.transform(found, lambda f: pseudonym(f, key))
    joined = F.array_join(F.zip_with(between, replaced, lambda b, r: F.concat(b, F.coalesce(r, F.lit("")))), "")
    return F.when(text.rlike(HINT), joined).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The key named by ``KEY_CONF``, or a fresh random one."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; rows, other columns and their order stay.

    The whole text is searched. Null and empty texts, repeated rows and an empty table
    pass through. The key is read from a table of one row, so plans and their logs don't show it.
    """
    hidden = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    keyed = docs.withColumn(text_col, F.struct(F.col(text_col).alias("text"), hidden.alias("key")))
    return keyed.withColumn(text_col, pseudonymised(F.col(text_col)["text"], F.col(text_col)["key"]))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = pseudonymise(read_table(spark, root, "documents"), session_key(spark))
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))
