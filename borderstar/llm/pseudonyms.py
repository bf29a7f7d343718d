"""Replaces personal numbers, dates and addresses in texts by pseudonyms of the same format.

Each value is permuted within its format by a keyed Feistel network: in every round, the characters at even or odd
places move on by an amount that depends on the key and on all the others. So equal values get equal pseudonyms in all
documents, different ones different pseudonyms, and whoever has the key can undo them. A card or phone number has the
same digits however it is written. Everything is column expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: What a value looks like, by kind. A match begins and ends at the border of a word.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}[/.][0-9]{1,2}[/.][0-9]{4})(?![0-9/-])",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"[0-9](?:[ -]?[0-9]){12,18}(?![0-9-])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9-])",
}
#: After a date, a time of day may follow the letter T.
ANY = r"(?<![A-Za-z0-9._%+-])(?:" + "|".join(PATTERNS.values()) + r")(?!(?!(?<=-[0-9]{1,2})T[0-9]{2})[A-Za-z0-9_])"

#: A card number may stand in a longer run of digit groups, beside an expiry date, a check code or another number. There
#: it begins like those of payment cards and has up to five groups, all but the last of four digits or more.
_CARD_START, _CARD_END = r"(?<![A-Za-z0-9_%+])(?<![^A-Za-z][.])", r"(?![A-Za-z0-9_]|[A-Za-z0-9._%+-]*@)"
_CARD_GROUPS = ["[0-9]{13,19}", *(f"[0-9]{{4,}}(?:[ -][0-9]{{4,}}){{{n}}}[ -][0-9]+" for n in range(4))]

#: The last digits of a phone number, which are permuted. What stands before them is a country code or a dialling prefix.
NATIONAL = 10

#: Days from 1900-01-01 to 2099-12-31 are 229 x 319, so a day is a pair of numbers that a Feistel network can permute.
FIRST_DAY, FACTORS = "DATE'1900-01-01'", (229, 319)


def _feistel(values: str, sizes: str, key: str) -> str:
    """SQL for an array of whole numbers permuted within 0 to its ``sizes``, each place staying in its range."""
    others = f"array_join(filter(v, (y, j) -> (j + r) % 2 = 1), ',')"
    amount = f"cast(conv(substr(sha2(concat_ws('|', {key}, r, i, size(v), {others}), 256), 1, 12), 16, 10) AS bigint)"
    step = f"transform(v, (x, i) -> if((i + r) % 2 = 0, (x + {amount}) % element_at({sizes}, i + 1), x))"
    return f"aggregate(sequence(0, {ROUNDS - 1}), {values}, (v, r) -> {step})"


def _luhn_sum(digits: str) -> str:
    """SQL for the Luhn sum of an array of digits, of which the last counts once."""
    double = "cast(d AS int) * 2 - if(cast(d AS int) > 4, 9, 0)"
    return f"aggregate(transform(reverse({digits}), (d, n) -> if(n % 2 = 1, {double}, cast(d AS int))), 0, (a, d) -> a + d)"


def _characters(text: str, key: str, leading: str = "false") -> str:
    """SQL for ``text`` with its letters and digits permuted within their kind; what stands between them has no influence.

    ``leading`` is SQL for the places (n, counted from 0, of s) whose digit stays 0 or 1 if it is, and else from 2 to 9.
    """
    code = f"transform(regexp_extract_all({text}, '[A-Za-z0-9]', 0), c -> ascii(c))"
    first = f"exists(array(size({code})), s -> {leading})"
    low = f"transform({code}, (c, n) -> CASE WHEN c > 96 THEN 97 WHEN c > 64 THEN 65 WHEN {first} THEN if(c < 50, c, 50) ELSE 48 END)"
    size = f"transform({code}, (c, n) -> CASE WHEN c > 64 THEN 26 WHEN {first} THEN if(c < 50, 1, 8) ELSE 10 END)"
    start = f"transform(zip_with({code}, {low}, (c, l) -> c - l), c -> cast(c AS bigint))"
    new = f"zip_with({_feistel(start, size, key)}, {low}, (c, l) -> char(c + l))"
    return f"array_join(zip_with(split({text}, '[A-Za-z0-9]', -1), {new}, (b, c) -> concat(b, coalesce(c, ''))), '')"


def _ssn_pseudonym(key: str) -> str:
    """SQL for another valid social security number: areas 001 to 899 but 666, and no part all zeros."""
    area, group, serial = (f"cast(substr(m, {at}, {n}) AS bigint)" for at, n in ((1, 3), (5, 2), (8, 4)))
    valid = f"{area} BETWEEN 1 AND 899 AND {area} <> 666 AND {group} > 0 AND {serial} > 0"
    moved = _feistel(f"array({area} - if({area} > 666, 2, 1), {group} - 1, {serial} - 1)", "array(898, 99, 9999)", key)
    written = "format_string('%03d-%02d-%04d', v[0] + if(v[0] > 664, 2, 1), v[1] + 1, v[2] + 1)"
    return f"if({valid}, element_at(transform(array({moved}), v -> {written}), 1), NULL)"


def _date_pseudonym(date: str, key: str) -> str:
    a, b = FACTORS
    day = f"datediff({date}, {FIRST_DAY})"
    moved = _feistel(f"array(cast({day} DIV {b} AS bigint), cast({day} % {b} AS bigint))", f"array({a}, {b})", key)
    return f"aggregate({moved}, cast(0 AS bigint), (s, x) -> s * {b} + x, s -> date_add({FIRST_DAY}, cast(s AS int)))"


def _date_of(value: str) -> str:
    """SQL for the valid date that ``value`` writes; day before month unless only the other fits."""
    iso, european, american = (f"cast(try_to_timestamp(replace({value}, '.', '/'), '{f}') AS date)" for f in ("yyyy-M-d", "d/M/yyyy", "M/d/yyyy"))
    return f"CASE WHEN {value} LIKE '%-%' THEN {iso} ELSE coalesce({european}, {american}) END"


def _pseudonym(key: str) -> str:
    """SQL for the pseudonym of the match ``m``, or null if it isn't a valid value of its kind."""
    is_a = {kind: f"m RLIKE '^(?:{pattern})$'".replace("\\", "\\\\") for kind, pattern in PATTERNS.items()}
    octets = "transform(split(m, '[.]'), o -> cast(o AS bigint))"
    moved = _feistel(octets, "array(256, 256, 256, 256)", key)
    digits = "regexp_extract_all(m, '[0-9]', 0)"
    date = _date_of("m")
    new_date = _date_pseudonym(date, key)
    order = "CASE WHEN m LIKE '%-%' THEN 'yyyy-MM-dd' WHEN try_to_timestamp(replace(m, '.', '/'), 'd/M/yyyy') IS NULL THEN 'MM/dd/yyyy' ELSE 'dd/MM/yyyy' END"
    unpadded = "m RLIKE '(^|[/.-])[0-9]([/.-]|$)'"
    written = f"date_format({new_date}, if({unpadded}, replace(replace({order}, 'MM', 'M'), 'dd', 'd'), {order}))"
    card = _characters("substr(m, 1, length(m) - 1)", key, "n = 0")
    national = f"regexp_extract(m, '(?:[0-9][^0-9]*){{1,{NATIONAL}}}$', 0)"
    phone = f"concat(substr(m, 1, length(m) - length({national})), {_characters(national, key, 's - n IN (7, 10)')})"
    check = _luhn_sum("regexp_extract_all(concat(p, '0'), '[0-9]', 0)")
    with_check = f"element_at(transform(array({card}), p -> concat(p, (10 - {check} % 10) % 10)), 1)"
    return f"""CASE
        WHEN {is_a['email']} THEN concat({_characters("substring_index(m, '@', 1)", key)}, '@', substring_index(m, '@', -1))
        WHEN {is_a['ip']} THEN if(forall({octets}, o -> o < 256), array_join({moved}, '.'), NULL)
        WHEN {is_a['date']} THEN if(year({date}) BETWEEN 1900 AND 2099, if(m LIKE '%.%', replace({written}, '/', '.'), {written}), NULL)
        WHEN {is_a['ssn']} THEN {_ssn_pseudonym(key)}
        WHEN {is_a['card']} THEN if({_luhn_sum(digits)} % 10 = 0, {with_check}, NULL)
        WHEN {is_a['phone']} AND size({digits}) BETWEEN 8 AND 15 THEN {phone}
    END"""


def _with_cards(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a pattern for exactly the valid card numbers in column ``text``, the longest first."""
    runs = [F.regexp_extract_all(F.col(text), F.lit(f"{_CARD_START}(?=[3-6]|2[2-7])(?=({g}){_CARD_END})"), F.lit(1)) for g in _CARD_GROUPS]
    digits = "regexp_extract_all(c, '[0-9]', 0)"
    valid = f"filter(`cards of text`, c -> size({digits}) BETWEEN 13 AND 19 AND {_luhn_sum(digits)} % 10 = 0)"
    longest_first = f"array_join(array_sort({valid}, (a, b) -> length(b) - length(a)), '|')"
    return (
        docs.withColumn("cards of text", F.array_distinct(F.concat(*runs)))
        .withColumn("cards of text", F.expr(longest_first))
        .withColumn("cards of text", F.when(F.col("cards of text") == "", "(?!)").otherwise(F.concat(F.lit(f"{_CARD_START}(?:"), "cards of text", F.lit(f"){_CARD_END}"))))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every valid value in column ``text`` replaced, and the number of them in ``n_replaced``.

    Values are e-mail addresses (the part before @), IPv4 addresses, dates from 1900 to 2099, valid social security numbers,
    payment card numbers with a right check digit (their pseudonyms have one too), and phone numbers (their last
    ``NATIONAL`` digits, so that they are linked with and without a country code). All else stays
    as it is; a null text stays null, with none replaced. An existing column ``n_replaced`` is overwritten.
    """
    cards = F.regexp_extract_all(F.col(text), F.col("cards of text"), F.lit(0))
    beside_cards = F.split(F.col(text), F.col("cards of text"), -1)
    others = F.transform(beside_cards, lambda t: F.regexp_extract_all(t, F.lit(ANY), F.lit(0)))
    found = F.flatten(F.zip_with(others, cards, lambda o, c: F.when(c.isNull(), o).otherwise(F.concat(o, F.array(c)))))
    secret = "'" + key.replace("\\", "\\\\").replace("'", "\\'") + "'"
    new: Column = F.expr(f"transform(`matches of text`, m -> {_pseudonym(secret)})")
    between = F.flatten(F.transform(beside_cards, lambda t: F.split(t, ANY, -1)))
    kept = F.zip_with("new of text", "matches of text", lambda n, m: F.coalesce(n, m))
    rebuilt = F.array_join(F.zip_with(between, kept, lambda p, m: F.concat(p, F.coalesce(m, F.lit("")))), "")
    has_any = F.size("matches of text") > 0
    return (
        _with_cards(docs, text)
        .withColumn("matches of text", found)
        .withColumn("new of text", new)
        .withColumn(text, F.when(has_any, rebuilt).otherwise(F.col(text)))
        .withColumn("n_replaced", F.coalesce(F.size(F.filter("new of text", lambda n: n.isNotNull())), F.lit(0)))
        .drop("cards of text", "matches of text", "new of text")
    )
