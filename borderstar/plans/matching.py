"""Port towns matched to demographics cities despite small differences in spelling.

Two names match when few enough edits turn one into the other. Instead of comparing all pairs, the longer name is cut into
one part more than it may have edits: at least one part then stands unchanged in the other name, shifted by no more
places than there are edits. Only names that share such a part are compared.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for each so many letters of the longer name.
LETTERS_PER_EDIT = 4


def _accented() -> tuple[str, str]:
    """Latin, Greek and Cyrillic letters with accents, and the letters without them."""
    plain = {chr(i): unicodedata.normalize("NFD", chr(i))[0] for i in [*range(0xC0, 0x530), *range(0x1E00, 0x2000)]}
    pairs = [(a, b) for a, b in plain.items() if a != b and b.isalnum()]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def comparable(name: Column) -> Column:
    """``name`` without case, accents, blanks and punctuation."""
    return F.lower(F.regexp_replace(F.translate(name, *_accented()), r"[^\p{L}\p{Nd}]", ""))


def _parts(length: Column, turn) -> Column:
    """``turn(number, start, end)`` of each part of a name of ``length`` letters."""
    edits = F.floor(length / LETTERS_PER_EDIT)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), edits),
        lambda i: turn(i, F.floor(i * length / (edits + 1)), F.floor((i + 1) * length / (edits + 1))),
    )


def _own_parts(name: Column) -> Column:
    """The parts of ``name`` as the longer name of a pair."""
    return _parts(F.length(name), lambda i, start, end: F.concat_ws(" ", F.length(name), i, F.substring(name, start + 1, end - start)))


def _possible_parts(name: Column) -> Column:
    """The parts that longer names, or names as long, may have if they match ``name``."""
    own = F.length(name)

    def places(length: Column) -> Column:
        edits = F.floor(length / LETTERS_PER_EDIT)

        def found(i: Column, start: Column, end: Column) -> Column:
            low, high = F.greatest(start - edits, F.lit(0)), F.least(start + edits, own - (end - start))
            part = F.transform(F.sequence(low, F.greatest(low, high)), lambda at: F.concat_ws(" ", length, i, F.substring(name, at + 1, end - start)))
            return F.when(low <= high, part).otherwise(F.array().cast("array<string>"))

        return F.flatten(_parts(length, found))

    longest = F.floor(own * LETTERS_PER_EDIT / (LETTERS_PER_EDIT - 1)).cast("int")
    return F.array_distinct(F.flatten(F.transform(F.sequence(own, longest), places)))


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left_name, right_name, edits): all pairs of non-empty names with edits up to a quarter of the longer one's length.

    Each side has one column, ``name``. Repeated names count once.
    """
    a, b = (df.select("name").where("name != ''").distinct() for df in (left, right))
    name = F.col("name")

    def meet(longer: DataFrame, shorter: DataFrame, names: tuple[str, str]) -> DataFrame:
        own = longer.select(name.alias(names[0]), F.explode(_own_parts(name)).alias("part"))
        other = shorter.select(name.alias(names[1]), F.explode(_possible_parts(name)).alias("part"))
        return own.join(other, "part").select("left_name", "right_name")

    pairs = meet(a, b, ("left_name", "right_name")).union(meet(b, a, ("right_name", "left_name"))).distinct()
    edits = F.levenshtein("left_name", "right_name")
    longest = F.greatest(F.length("left_name"), F.length("right_name"))
    return pairs.withColumn("edits", edits).where(F.col("edits") * LETTERS_PER_EDIT <= longest)


def match_ports_to_cities(ports: DataFrame, cities: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """(port_id, port_name, city, state_code, edits, same_state): all matches of port towns and cities.

    ``overrides(port_id, city, state_code)`` holds matches made by hand: a port listed there gets only those of them whose city
    exists, and a null city gives it none. A port may match several cities. States don't decide about a match.
    """
    ports, cities = ports.withColumn("port", comparable(F.col("port_name"))), cities.withColumn("town", comparable(F.col("city")))
    named = similar_names(ports.select(F.col("port").alias("name")), cities.select(F.col("town").alias("name")))
    pairs = (
        ports.join(named, F.col("port") == F.col("left_name"))
        .join(cities.select("city", "state_code", "town"), F.col("right_name") == F.col("town"))
        .select("port_id", "port_name", "port_state", "city", "state_code", "edits")
    )
    if overrides is not None:
        chosen = (
            ports.join(overrides.select("port_id", "city", "state_code").distinct(), "port_id")
            .join(cities.select("city", "state_code", "town"), ["city", "state_code"])
            .select("port_id", "port_name", "port_state", "city", "state_code", F.levenshtein("port", "town").alias("edits"))
        )
        pairs = pairs.join(overrides.select("port_id").distinct(), "port_id", "left_anti").unionByName(chosen)
    same = F.coalesce(F.upper(F.trim("port_state")) == F.col("state_code"), F.lit(False))
    return pairs.select("port_id", "port_name", "city", "state_code", F.col("edits").cast("int").alias("edits"), same.alias("same_state"))
