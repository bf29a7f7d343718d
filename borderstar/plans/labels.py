"""Code-list text to dimension tables.

The code lists come as the text of a SAS format file, one row per line. A block starts at a line whose first word
is ``value`` and runs to the first semicolon outside quotes; each entry inside is ``code = 'label'``. The visa
categories are written as ``n = Word`` pairs inside a comment instead.

Blocks are found without a global window over the lines: the few block-start and block-end lines are paired
first, then every line is matched to the interval of its block with a range join against that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderstar.functions import blank_to_null, collapse_blanks
from borderstar.operators.joins import is_bounded

# A quoted SAS string, with a doubled quote standing for one quote.
_QUOTED = r"'(?:[^']|'')*'"
_VALUE_START = r"^\s*value\s+(\S+)"
_QUOTED_ENTRY = r"^\s*'((?:[^']|'')*)'\s*=\s*'((?:[^']|'')*)'"
_BARE_ENTRY = r"^\s*([0-9]+)\s*=\s*'((?:[^']|'')*)'"
_COMMENT_ENTRY = r"^\s*([0-9]+)\s*=\s*(.*)$"
# The comment that lists the visa categories, and the name its entries are given.
VISA_COMMENT_START = "/* I94VISA"
VISA_FORMAT = "i94visa"

# Format names of the blocks each dimension is built from.
COUNTRY_FORMAT = "i94cntyl"
PORT_FORMAT = "$i94prtl"
MODE_FORMAT = "i94model"
STATE_FORMAT = "i94addrl"

# Port codes that stand for no real port, and the catch-all state code.
PLACEHOLDER_PORT_CODES = ["XXX", "888", "UNK", "ZZZ"]
OTHER_STATE_CODE = "99"


def _intervals(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Pair each start line with the first end line at or after it, or the line before the next start if that comes first.

    ``starts`` has (line_no, name), ``ends`` has (line_no). Only these marker lines are ordered, so the window
    sees a handful of rows however long the text is.
    """
    markers = starts.select("line_no", "name", F.lit(0).alias("is_end")).unionByName(
        ends.select("line_no", F.lit(None).cast("string").alias("name"), F.lit(1).alias("is_end"))
    )
    following = Window.orderBy("line_no", "is_end").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.orderBy("line_no", "is_end").rowsBetween(1, Window.unboundedFollowing)
    next_end = F.min(F.when(F.col("is_end") == 1, F.col("line_no"))).over(following)
    next_start = F.min(F.when(F.col("is_end") == 0, F.col("line_no"))).over(later)
    return (
        markers.withColumn("end_line", F.least(next_end, next_start - 1))
        .where(F.col("is_end") == 0)
        .select(F.col("name"), F.col("line_no").alias("start_line"), "end_line")
    )


def _lines_in(lines: DataFrame, blocks: DataFrame, include_start: bool) -> DataFrame:
    lo = F.col("line_no") >= F.col("start_line") if include_start else F.col("line_no") > F.col("start_line")
    cond = lo & (F.col("end_line").isNull() | (F.col("line_no") <= F.col("end_line")))
    return lines.join(F.broadcast(blocks), cond, "inner")


def extract_value_labels(label_lines: DataFrame) -> DataFrame:
    """Parse code-list text into (format_name, code, label, line_no), one row per coded entry.

    Codes keep their padding; labels keep theirs, with a doubled quote read as one quote. Entries of the visa
    comment form block ``i94visa`` with unquoted, trimmed labels.
    """
    lines = label_lines.select(F.col("line_no").cast("long").alias("line_no"), "text")
    text = F.col("text")
    outside_quotes = F.regexp_replace(text, _QUOTED, "")

    # value blocks: this is bounded by the number of statements, the block table is broadcast
    starts = lines.where(text.rlike(_VALUE_START)).select(
        "line_no", F.regexp_extract(text, _VALUE_START, 1).alias("name")
    )
    ends = lines.where(outside_quotes.contains(";")).select("line_no")
    blocks = _intervals(starts, ends)
    in_block = _lines_in(lines.where(~text.rlike(_VALUE_START)), blocks, include_start=False)
    quoted = text.rlike(_QUOTED_ENTRY)
    bare = text.rlike(_BARE_ENTRY)
    value_entries = in_block.where(quoted | bare).select(
        F.col("name").alias("format_name"),
        F.when(quoted, F.regexp_extract(text, _QUOTED_ENTRY, 1))
        .otherwise(F.regexp_extract(text, _BARE_ENTRY, 1))
        .alias("code"),
        F.regexp_replace(
            F.when(quoted, F.regexp_extract(text, _QUOTED_ENTRY, 2)).otherwise(F.regexp_extract(text, _BARE_ENTRY, 2)),
            "''",
            "'",
        ).alias("label"),
        "line_no",
    )

    # the visa categories written inside a comment
    c_starts = lines.where(F.ltrim(text).startswith(VISA_COMMENT_START)).select(
        "line_no", F.lit(VISA_FORMAT).alias("name")
    )
    c_ends = lines.where(text.contains("*/")).select("line_no")
    comments = _intervals(c_starts, c_ends)
    in_comment = _lines_in(lines, comments, include_start=True).where(text.rlike(_COMMENT_ENTRY))
    # a literal name lets Catalyst drop this branch when another block is asked for
    comment_entries = in_comment.select(
        F.lit(VISA_FORMAT).alias("format_name"),
        F.regexp_extract(text, _COMMENT_ENTRY, 1).alias("code"),
        F.trim(F.regexp_replace(F.regexp_extract(text, _COMMENT_ENTRY, 2), r"\*/.*$", "")).alias("label"),
        "line_no",
    )
    return value_entries.unionByName(comment_entries)


def _block(labels: DataFrame, format_name: str) -> DataFrame:
    return labels.where(F.col("format_name") == format_name)


def build_ports(labels: DataFrame) -> DataFrame:
    """Ports dimension (port_id, port_name, port_state) from the port block.

    Placeholders are dropped; a trailing '(...)' part or '#TAG' is removed; '.', '#', '&' and quotes are
    deleted; '/' becomes ' - '; the last comma separates the place from the state part.
    """
    port_id = F.trim(F.col("code"))
    label = F.trim(F.col("label"))
    kept = _block(labels, PORT_FORMAT).where(
        ~label.startswith("No PORT Code") & ~label.startswith("Collapsed") & ~port_id.isin(PLACEHOLDER_PORT_CODES)
    )
    cleaned = F.regexp_replace(label, r"\s*(\([^()]*\)|#\S+)$", "")
    cleaned = F.regexp_replace(cleaned, r"[.#&'\"]", "")
    cleaned = F.regexp_replace(cleaned, "/", " - ")
    last_comma = F.regexp_extract(cleaned, r"^(.*),([^,]*)$", 0) != ""
    place = F.when(last_comma, F.regexp_extract(cleaned, r"^(.*),([^,]*)$", 1)).otherwise(cleaned)
    state = F.when(last_comma, F.regexp_extract(cleaned, r"^(.*),([^,]*)$", 2))
    return kept.select(
        port_id.alias("port_id"),
        collapse_blanks(F.regexp_replace(place, ",", "")).alias("port_name"),
        blank_to_null(collapse_blanks(state)).alias("port_state"),
    )


def build_countries(labels: DataFrame) -> DataFrame:
    """Countries dimension (country_id, country_name) from the country block.

    Placeholder entries are dropped; a leading 'INVALID: ' is removed; the name is cut at the first ',' or
    ' ('; '.' is deleted and '/' becomes a blank. Names may repeat across ids.
    """
    label = F.col("label")
    kept = _block(labels, COUNTRY_FORMAT).where(
        ~F.trim(label).startswith("No Country Code") & (F.trim(label) != "UNKNOWN")
    )
    name = F.regexp_replace(label, r"^INVALID: ", "")
    name = F.regexp_replace(name, r"(,| \().*$", "")
    name = F.regexp_replace(F.regexp_replace(name, r"\.", ""), "/", " ")
    return kept.select(
        F.trim(F.col("code")).try_cast("int").alias("country_id"),
        F.trim(name).alias("country_name"),
    )


def build_states(labels: DataFrame) -> DataFrame:
    """States dimension (state_id, state_name) from the state block, without the catch-all code 99."""
    code = F.trim(F.col("code"))
    return (
        _block(labels, STATE_FORMAT)
        .where(code != OTHER_STATE_CODE)
        .select(code.alias("state_id"), F.trim(F.regexp_replace("label", r"\.", "")).alias("state_name"))
    )


def build_modes(labels: DataFrame) -> DataFrame:
    """Travel-mode dimension (mode_id, mode_name); code 9, 'Not reported', is a row of its own."""
    return _block(labels, MODE_FORMAT).select(
        F.trim(F.col("code")).try_cast("int").alias("mode_id"), F.trim("label").alias("mode_name")
    )


def build_visa_categories(labels: DataFrame) -> DataFrame:
    """Visa-category dimension (visa_id, visa_category) from the pairs inside the visa comment."""
    return _block(labels, VISA_FORMAT).select(
        F.trim(F.col("code")).try_cast("int").alias("visa_id"), F.trim("label").alias("visa_category")
    )


def dimensions_from_entries(labels: DataFrame) -> dict[str, DataFrame]:
    """All five dimensions built from parsed code-list entries, keyed by table name."""
    return {
        "ports": build_ports(labels),
        "countries": build_countries(labels),
        "modes": build_modes(labels),
        "states": build_states(labels),
        "visa_categories": build_visa_categories(labels),
    }


def label_dimensions(label_lines: DataFrame) -> dict[str, DataFrame]:
    """All five dimensions built from the code-list text, keyed by table name."""
    return dimensions_from_entries(extract_value_labels(label_lines))


def dimensions_are_small(label_lines: DataFrame) -> bool:
    """True when the code-list text is short enough to broadcast every dimension built from it.

    No dimension can have more rows than the text has lines, so counting the lines bounds them all.
    """
    return is_bounded(label_lines)


# Reference queries in DuckDB SQL over the label_lines table, for checking the parser and the dimensions.
# They find blocks with ordered window functions over all lines instead of the range join used above.
EXTRACT_VALUE_LABELS_SQL = r"""
WITH l AS (
  SELECT line_no, text,
         regexp_matches(text, '^\s*value\s+\S+') AS is_start,
         regexp_extract(text, '^\s*value\s+(\S+)', 1) AS start_name,
         regexp_replace(text, '''(?:[^'']|'''')*''', '', 'g') LIKE '%;%' AS is_end,
         starts_with(ltrim(text), '/* I94VISA') AS is_visa_start,
         text LIKE '%*/%' AS is_comment_end
  FROM label_lines),
m AS (
  SELECT *,
         max(CASE WHEN is_start THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS last_start,
         max(CASE WHEN is_end THEN line_no END)
           OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_end_before,
         max(CASE WHEN is_visa_start THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS last_visa,
         max(CASE WHEN is_comment_end THEN line_no END)
           OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_comment_end_before
  FROM l),
block_lines AS (
  SELECT m.line_no, m.text, s.start_name AS format_name
  FROM m JOIN l s ON s.line_no = m.last_start
  WHERE NOT m.is_start AND (m.last_end_before IS NULL OR m.last_end_before < m.last_start)),
value_entries AS (
  SELECT format_name,
         CASE WHEN regexp_matches(text, '^\s*''(?:[^'']|'''')*''\s*=\s*''')
              THEN regexp_extract(text, '^\s*''((?:[^'']|'''')*)''\s*=', 1)
              WHEN regexp_matches(text, '^\s*[0-9]+\s*=\s*''') THEN regexp_extract(text, '^\s*([0-9]+)\s*=', 1) END AS code,
         replace(regexp_extract(text, '^\s*(?:''(?:[^'']|'''')*''|[0-9]+)\s*=\s*''((?:[^'']|'''')*)''', 1), '''''', '''') AS label,
         line_no
  FROM block_lines),
visa_entries AS (
  SELECT 'i94visa' AS format_name, regexp_extract(text, '^\s*([0-9]+)\s*=\s*(.*)$', 1) AS code,
         trim(regexp_replace(regexp_extract(text, '^\s*([0-9]+)\s*=\s*(.*)$', 2), '\*/.*$', '')) AS label, line_no
  FROM m
  WHERE last_visa IS NOT NULL AND (last_comment_end_before IS NULL OR last_comment_end_before < last_visa)
    AND regexp_matches(text, '^\s*[0-9]+\s*=\s*(.*)$'))
SELECT format_name, code, label, CAST(line_no AS BIGINT) AS line_no FROM value_entries WHERE code IS NOT NULL
UNION ALL
SELECT format_name, code, label, CAST(line_no AS BIGINT) FROM visa_entries
"""


def _from_entries(body: str) -> str:
    """A query over the parsed entries: ``body`` is either further CTEs (starting with a comma) or a SELECT."""
    return "WITH entries AS (" + EXTRACT_VALUE_LABELS_SQL + ")\n" + body


BUILD_PORTS_SQL = _from_entries(r"""
, kept AS (
  SELECT trim(code) AS port_id, trim(label) AS t FROM entries
  WHERE format_name = '$i94prtl' AND NOT starts_with(trim(label), 'No PORT Code')
    AND NOT starts_with(trim(label), 'Collapsed') AND trim(code) NOT IN ('XXX', '888', 'UNK', 'ZZZ')),
cleaned AS (
  SELECT port_id,
         replace(regexp_replace(regexp_replace(t, '\s*(\([^()]*\)|#\S+)$', ''), '[.#&''"]', '', 'g'), '/', ' - ') AS x
  FROM kept)
SELECT port_id,
       trim(regexp_replace(replace(CASE WHEN x LIKE '%,%' THEN regexp_extract(x, '^(.*),([^,]*)$', 1) ELSE x END, ',', ''),
                           ' {2,}', ' ', 'g')) AS port_name,
       nullif(trim(regexp_replace(CASE WHEN x LIKE '%,%' THEN regexp_extract(x, '^(.*),([^,]*)$', 2) END, ' {2,}', ' ', 'g')),
              '') AS port_state
FROM cleaned
""")

BUILD_COUNTRIES_SQL = _from_entries(r"""
SELECT TRY_CAST(trim(code) AS INTEGER) AS country_id,
       trim(replace(replace(regexp_replace(regexp_replace(label, '^INVALID: ', ''), '(,| \().*$', ''), '.', ''), '/', ' '))
         AS country_name
FROM entries
WHERE format_name = 'i94cntyl' AND NOT starts_with(trim(label), 'No Country Code') AND trim(label) <> 'UNKNOWN'
""")

BUILD_STATES_SQL = _from_entries(r"""
SELECT trim(code) AS state_id, trim(replace(label, '.', '')) AS state_name
FROM entries WHERE format_name = 'i94addrl' AND trim(code) <> '99'
""")

BUILD_MODES_SQL = _from_entries(r"""
SELECT TRY_CAST(trim(code) AS INTEGER) AS mode_id, trim(label) AS mode_name FROM entries WHERE format_name = 'i94model'
""")

BUILD_VISA_CATEGORIES_SQL = _from_entries(r"""
SELECT TRY_CAST(trim(code) AS INTEGER) AS visa_id, trim(label) AS visa_category FROM entries WHERE format_name = 'i94visa'
""")
