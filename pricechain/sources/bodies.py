"""Reading the wide CSV cross-tabs stored as release bodies.

A body is Latin-1 text: a header line of double-quoted field names, then one
line per (place, commodity) with quoted label cells and unquoted value cells,
one value per period column.  Files of one table differ in their period
columns and sometimes in the order of the label columns, so every body is
read with its own header and columns are matched by name, never by position.

The parse is expressed with built-in SQL functions, so it stays in the JVM
inside whole-stage code generation:

1. only the kept bodies are fetched: their payload ids (at most two per table)
   are pushed into the Parquet scan as an `IN` filter;
2. each body is decoded and its header parsed, once, into label positions and
   period descriptors;
3. its lines leave in runs, each with the parsed header, for a number of tasks
   sized by the bodies' bytes. The runs of a body stay together up to the size of
   a task, so its cells can be written where they are parsed. The cells of a very
   large body are parsed by many tasks; only its decoding is one task's work;
4. every data line is split into cells, each kept period is zipped with its
   cell, and only those (period, cell) pairs are exploded into long rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: English month names as they appear in period columns such as `2018 January`.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

#: Three-letter month names of the price index's period columns (`2018 Jan`).
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug",
                       "Sep", "Oct", "Nov", "Dec")

#: One CSV cell: a double-quoted field (quotes doubled inside) or a bare one.
CELL_PATTERN = '(?:^|,)("(?:[^"]|"")*"|[^,]*)'

#: Label columns a body may carry, by header name.
LABEL_COLUMNS = {
    "geolocation": "Geolocation",
    "commodity": "Commodity",
    "type": "Type",
    "species": "Species",
    "description": "Commodity Description",
}

#: SQL template for the lines of a text, which end in `\n` or `\r\n`. Splitting at one plain character is far cheaper than by a pattern.
LINES_SQL = r"split(replace({text}, '\r\n', '\n'), '\n')"

#: Body text per parse task.  Cells expand about tenfold when unpivoted.
TEXT_BYTES_PER_PARTITION = 8 * 1024 * 1024

#: Lines that move together, beside one copy of their body's header.
LINES_PER_RUN = 100


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def split_cells_sql(line: str) -> str:
    """SQL for the cells of a CSV line, with the quotes of quoted cells removed.

    Only the part up to the last quote needs the pattern. The value cells, which
    are most of a line, come after it and are split at their commas.
    """
    bare = _after_quotes_sql(line)
    return (f"CASE WHEN NOT contains({line}, '\"') THEN split({line}, ',') WHEN startswith({bare}, ',') "
            f"THEN concat({_quoted_sql(_head_sql(line))}, split(substring({bare}, 2), ',')) ELSE {_quoted_sql(line)} END")


def first_cells_sql(line: str) -> str:
    """SQL for the first cells of a CSV line, as `split_cells_sql` gives them: at least those up to its last quote."""
    return (f"CASE WHEN NOT contains({line}, '\"') THEN split({line}, ',') "
            f"WHEN startswith({_after_quotes_sql(line)}, ',') THEN {_quoted_sql(_head_sql(line))} ELSE {_quoted_sql(line)} END")


def _after_quotes_sql(line: str) -> str:
    return f"substring_index({line}, '\"', -1)"


def _head_sql(line: str) -> str:
    return f"left({line}, length({line}) - length({_after_quotes_sql(line)}))"


def _quoted_sql(text: str) -> str:
    return (f"transform(regexp_extract_all({text}, '{CELL_PATTERN}', 1), c -> "
            "CASE WHEN length(c) >= 2 AND startswith(c, '\"') AND endswith(c, '\"') "
            "THEN replace(substring(c, 2, length(c) - 2), '\"\"', '\"') ELSE c END)")


_FULL = "^[0-9]{4} (" + "|".join(MONTH_NAMES) + ")$"
_ABBR = "^[0-9]{4} (" + "|".join(MONTH_ABBREVIATIONS) + ")$"
_QUARTER = "^[0-9]{4} Quarter [1-4]$"

#: SQL describing header column `n` at index `i`: cell index, name, period
#: start, length in months and style (`month` for `2018 January`, `mon` for
#: `2018 Jan`, `quarter` for `2018 Quarter 3`; null for labels, `Annual`, `Ave`).
PERIOD_DESCRIPTOR_SQL = f"""named_struct(
  'index', i,
  'name', n,
  'month', CASE
    WHEN n RLIKE '{_FULL}' THEN make_date(int(substring(n, 1, 4)),
         array_position(array({_sql_list(MONTH_NAMES)}), substring(n, 6)), 1)
    WHEN n RLIKE '{_ABBR}' THEN make_date(int(substring(n, 1, 4)),
         array_position(array({_sql_list(MONTH_ABBREVIATIONS)}), substring(n, 6)), 1)
    WHEN n RLIKE '{_QUARTER}' THEN make_date(int(substring(n, 1, 4)), int(substring(n, 14, 1)) * 3 - 2, 1)
  END,
  'months', CASE WHEN n RLIKE '{_QUARTER}' THEN 3
                 WHEN n RLIKE '{_FULL}' OR n RLIKE '{_ABBR}' THEN 1 END,
  'style', CASE WHEN n RLIKE '{_FULL}' THEN 'month'
                WHEN n RLIKE '{_ABBR}' THEN 'mon'
                WHEN n RLIKE '{_QUARTER}' THEN 'quarter' END)"""

#: Period filters by name: which period columns a source keeps.  `species_at`
#: is the position of a body's Species column (-1 when it has none): fish
#: bodies are published by quarter, all other farm bodies by month.
PERIOD_FILTERS = {
    "month": "d.style = 'month'",
    # `May` is both the full and the short name: in an index body it is a short one.
    "mon": "d.style = 'mon' OR d.name RLIKE '^[0-9]{4} May$'",
    "farm": "CASE WHEN species_at >= 0 THEN d.style = 'quarter' ELSE d.style = 'month' END",
}


def kept_bodies(payloads: DataFrame, catalog: DataFrame, kinds: tuple[str, ...]) -> tuple[DataFrame, int]:
    """Bodies of the kept releases of the given kinds, decoded to text, and their total size.

    The kept catalog is at most two rows per table, so its payload ids and
    sizes are collected and the ids pushed into the scan.
    """
    kept = (catalog.filter(F.col("kept") & F.col("kind").isin(*kinds))
            .select("payload_id", "table_id", "updated", "snapshot_rank", "released_at", "kind", "n_bytes"))
    listed = kept.select("payload_id", "n_bytes").collect()
    ids = [row.payload_id for row in listed]
    total = sum(row.n_bytes or 0 for row in listed)
    bodies = (payloads.filter(F.col("payload_id").isin(ids))
              .select("payload_id", "content")
              .join(kept.drop("n_bytes"), "payload_id"))
    text = bodies.select(
        "payload_id", "table_id", "updated", "snapshot_rank", "released_at", "kind",
        F.decode("content", "ISO-8859-1").alias("text"))
    return text, total


def parse_partitions(spark, total_bytes: int) -> int:
    """Tasks for the line spread: by text volume, never fewer than the cluster's cores."""
    by_size = -(-total_bytes // TEXT_BYTES_PER_PARTITION)
    return max(spark.sparkContext.defaultParallelism, by_size, 1)


def body_lines(bodies: DataFrame, partitions: int, task_bytes: int = 1, periods: str = "true") -> DataFrame:
    """One row per data line of every body (blank lines dropped), beside its body's parsed header.

    The header gives label column positions (-1 when absent) and period
    descriptors, of which those that `periods` (SQL about `d`) holds for are kept.
    Lines move in runs, so it moves once per run.  A body goes to
    one task for each `task_bytes` of its text, at most to all.  The explicit
    partition count keeps adaptive execution from coalescing the spread back
    into a few tasks: the parse that follows is CPU-bound.
    """
    base = ["payload_id", "table_id", "snapshot_rank", "released_at", "kind"]
    tasks = F.least(F.ceil(F.length("text") / task_bytes), F.lit(partitions)).alias("tasks")
    positions = [f"array_position(names, '{name}') - 1 AS {key}_at" for key, name in LABEL_COLUMNS.items()]
    headed = bodies.select(*base, tasks, F.expr(LINES_SQL.format(text="text")).alias("lines")).selectExpr(
        *base, "tasks", "lines", f"{split_cells_sql('lines[0]')} AS names")
    runs = headed.selectExpr(
        *base, *positions, "tasks", f"(size(lines) - 1) div {LINES_PER_RUN} + 1 AS runs",
        f"filter(transform(names, (n, i) -> {PERIOD_DESCRIPTOR_SQL}), d -> d.style IS NOT NULL) AS periods",
        f"posexplode(transform(sequence(0, (size(lines) - 1) div {LINES_PER_RUN}), "
        f"r -> slice(lines, r * {LINES_PER_RUN} + 1, {LINES_PER_RUN}))) AS (run, run_lines)")
    # Each body starts at a task of its own choice and goes on with the next ones.
    task = F.expr(f"int(pmod(pmod(xxhash64(payload_id), {partitions}) + run * tasks div runs, {partitions}))")
    spread = (runs.repartitionById(partitions, task).drop("tasks", "runs")
              .withColumn("periods", F.expr(f"filter(periods, d -> {periods})")))
    return (spread.select("*", F.posexplode("run_lines").alias("place", "line"))
            .withColumn("line_no", F.col("run") * LINES_PER_RUN + F.col("place"))
            .filter("line_no > 0 AND line != ''").drop("run", "run_lines", "place"))


def cell_lines(kept: tuple[DataFrame, int], periods: str, keep_place: str | None = None) -> DataFrame:
    """One row per data line of wide bodies, with its label cells and, in `pairs`, its kept periods beside their cells.

    `periods` names a filter of `PERIOD_FILTERS`.  `keep_place` is SQL about
    `geolocation_cell`; it is evaluated on a line's first cells alone, so the
    value cells of dropped lines are never split.
    Output: payload_id, table_id, snapshot_rank, released_at, kind, line_no,
    geolocation_cell, commodity_cell, type_cell, species_cell,
    description_cell, pairs (period, month, months, cell).
    """
    bodies, total_bytes = kept
    partitions = parse_partitions(bodies.sparkSession, total_bytes)
    lines = body_lines(bodies, partitions, max(total_bytes // partitions, 1), PERIOD_FILTERS[periods])
    base = ["payload_id", "table_id", "snapshot_rank", "released_at", "kind", "line_no"]
    positions = [f"{key}_at" for key in LABEL_COLUMNS]
    if keep_place is not None:
        # A place that comes after the last quote is looked up among all cells.
        first = lines.withColumn("_first", F.expr(first_cells_sql("line")))
        place = f"coalesce(get(_first, geolocation_at), get({split_cells_sql('line')}, geolocation_at))"
        lines = first.withColumn("geolocation_cell", F.expr(place)).where(keep_place).drop("_first", "geolocation_cell")
    split = lines.selectExpr(*base, *positions, "periods", f"{split_cells_sql('line')} AS cells")
    labels = [f"get(cells, {key}_at) AS {key}_cell" for key in LABEL_COLUMNS]
    pairs = ("transform(periods, d -> named_struct("
             "'period', d.name, 'month', d.month, 'months', d.months, 'cell', get(cells, d.index))) AS pairs")
    return split.selectExpr(*base, *labels, pairs)


def wide_cells(kept: tuple[DataFrame, int], periods: str) -> DataFrame:
    """Long cells of wide bodies: one row for each of the `pairs` of `cell_lines`."""
    # explode_outer: a plain explode makes the optimizer infer `size(pairs) > 0`
    # and push it below, re-running the cell split once per period.
    return (cell_lines(kept, periods).select("*", F.explode_outer("pairs").alias("p"))
            .filter(F.col("p").isNotNull())
            .select("*", "p.period", "p.month", "p.months", "p.cell").drop("pairs", "p"))


def raw_cells(landed: DataFrame) -> DataFrame:
    """Every cell of landed bodies as published: table_id, updated, geolocation, commodity, period, value, price.

    `landed` has table_id, updated and content. `commodity` is the label cell
    beside the place, whatever its column is called. Missing marks are null, and
    `price` is null where the value is no number. A filter on table_id or
    updated reaches the scan, so other bodies aren't parsed.
    """
    labels = _sql_list(LABEL_COLUMNS.values())
    lines = landed.select("table_id", "updated", F.decode("content", "ISO-8859-1").alias("text")).selectExpr(
        "table_id", "updated", f"{LINES_SQL.format(text='text')} AS lines")
    headed = lines.selectExpr("table_id", "updated", "lines", f"{split_cells_sql('lines[0]')} AS names")
    described = headed.selectExpr(
        "table_id", "updated", "lines", "names", "array_position(names, 'Geolocation') - 1 AS geo_at",
        f"filter(sequence(0, size(names) - 1), i -> names[i] IN ({labels}) AND names[i] != 'Geolocation')[0] AS item_at")
    split = described.select("*", F.posexplode("lines").alias("line_no", "line")).where("line_no > 0 AND line != ''").selectExpr(
        "table_id", "updated", "geo_at", "item_at", "names", f"{split_cells_sql('line')} AS cells")
    # Zipped, not looked up one by one: a query that needs no labels would split the line again for each period.
    cells = split.selectExpr("table_id", "updated", "get(cells, geo_at) AS geolocation", "get(cells, item_at) AS commodity",
                             "explode_outer(arrays_zip(names, cells)) AS c")
    missing = _sql_list(("", ".", "..", "..."))
    return (cells.where(f"c.names NOT IN ({labels})")
            .selectExpr("table_id", "updated", "geolocation", "commodity", "c.names AS period",
                        f"CASE WHEN c.cells NOT IN ({missing}) THEN c.cells END AS value")
            .withColumn("price", F.expr("try_cast(value AS double)")))
