"""Column types inferred from text, in one pass over all of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.csvfiles import READ_OPTIONS

#: Types that a column may turn out to have, the narrowest first; text is what remains.
CANDIDATES = ("int", "bigint", "double", "boolean", "date", "timestamp_ntz")
#: How their values are written, which is narrower than what a cast accepts: no blanks around them, for one.
DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
SHAPES = {
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^(?:NaN|[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z",
    "boolean": r"^(?i:true|false)\z",
    "date": rf"^{DAY}\z",
    "timestamp_ntz": rf"^{DAY}[ T][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\.[0-9]+)?)?\z",
}
#: Forms from which a value turns back into the same text. Loads that widen columns later on need them.
EXACT_SHAPES = {
    "bigint": r"^(?:0|-?[1-9][0-9]*)\z",
    "double": r"^(?:NaN|-?Infinity|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:E-?[0-9]+)?)\z",
    "date": rf"^{DAY}\z",
    "timestamp_ntz": rf"^{DAY}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?\z",
}
#: Whole numbers up to this size are the same number as a double.
WHOLE_DOUBLE = 2**53


def as_text(value: str, kind: str) -> str:
    """SQL for the text that a value of type ``kind`` was read from, if it had the usual form."""
    return f"replace(cast({value} AS string), ' ', 'T')" if kind == "timestamp_ntz" else f"cast({value} AS string)"


#: Forms of a value, a bit each: whole numbers by size, other numbers and times that turn back into the same text
#: or not, and the rest.
INT, EXACT, LONG, NUMBER, OTHER_NUMBER, BOOLEAN, DATE, TIME, OTHER_TIME, TEXT = (1 << i for i in range(10))
#: The forms that each type fits, the narrowest type first.
FITTING = {"int": INT, "bigint": INT | EXACT | LONG, "double": INT | EXACT | NUMBER | OTHER_NUMBER, "boolean": BOOLEAN,
           "date": DATE, "timestamp_ntz": TIME | OTHER_TIME}


def form_of(value: str) -> str:
    """SQL for the form of a text. Each shape is matched once, and only texts of a type's shape are cast to it.

    A cast that fails costs far more than a match, so a whole number is cast to the widest type and then compared.
    """
    shaped = lambda kind: f"{value} rlike r'{EXACT_SHAPES[kind]}'"
    whole = f"try_cast({value} AS bigint)"
    return f"""CASE WHEN {value} IS NULL THEN 0
        WHEN {shaped("bigint")} THEN CASE WHEN {whole} BETWEEN -{2**31} AND {2**31 - 1} THEN {INT}
            WHEN {whole} BETWEEN -{WHOLE_DOUBLE} AND {WHOLE_DOUBLE} THEN {EXACT} WHEN {whole} IS NOT NULL THEN {LONG} ELSE {TEXT} END
        WHEN {shaped("double")} THEN if({as_text(f"try_cast({value} AS double)", "double")} = {value}, {NUMBER}, {OTHER_NUMBER})
        WHEN {value} IN ('true', 'false') THEN {BOOLEAN}
        WHEN {shaped("date")} THEN if(try_cast({value} AS date) IS NULL, {TEXT}, {DATE})
        WHEN {shaped("timestamp_ntz")} AND try_cast({value} AS timestamp_ntz) IS NOT NULL
            THEN if(contains({value}, '.') AND endswith({value}, '0'), {OTHER_TIME}, {TIME}) ELSE {TEXT} END"""


def column_forms(texts: DataFrame) -> DataFrame:
    """All forms that each text column holds, by the column's place; 0 for a column of nulls.

    The columns are stacked into one, so that the form of a value is worked out once, by code that is as short for
    many columns as for one: ``bit_or`` evaluates an expression twice, and the forms of all columns side by side
    make a method too long for the JVM to compile.
    """
    places = [str(i) for i in range(len(texts.columns))]
    stacked = texts.toDF(*places).unpivot([], places, "place", "text")
    return stacked.select("place", F.expr(form_of("text")).alias("form")).groupBy("place").agg(F.bit_or("form").alias("forms"))


def detect_types(texts: DataFrame) -> dict[str, tuple[str | None, str]]:
    """For each text column the first type that fits all its values, and the type that also keeps their texts.

    The first is None for a column of nulls. Whole numbers that a double cannot hold stay text. The second
    is ``string`` where values are written in another way than the type writes them, such as 1.50.
    """
    found = {int(row["place"]): row["forms"] for row in column_forms(texts).collect()}
    types = {}
    for place, column in enumerate(texts.columns):
        forms = found.get(place)
        kind = next((k for k, fitting in FITTING.items() if not forms & ~fitting), "string") if forms else None
        keeps_text = kind is not None and not (kind == "double" and forms != NUMBER or forms & OTHER_TIME)
        types[column] = kind, kind if keeps_text else "string"
    return types


def infer_types(texts: DataFrame) -> DataFrame:
    """``texts`` with each string column cast to the narrowest type that reads every value of it.

    Nulls say nothing about a type; a column of nulls stays text, and so does one with an empty text. Every value
    fits its type; ``try_cast`` keeps filters that run before the header lines are dropped from failing on them.
    """
    def fits(c: str, kind: str):
        return F.bool_and(F.when(F.col(c).isNotNull(), F.col(c).rlike(SHAPES[kind]) & F.col(c).try_cast(kind).isNotNull()))

    columns = [f"`{c}`" for c, kind in texts.dtypes if kind == "string"]
    if not columns:
        return texts
    checks = texts.agg(*[fits(c, k).alias(f"{i} {k}") for i, c in enumerate(columns) for k in CANDIDATES]).first()
    found = {c.strip("`"): next((k for k in CANDIDATES if checks[f"{i} {k}"]), None) for i, c in enumerate(columns)}
    return texts.select(*[F.col(f"`{c}`").try_cast(found[c]).alias(c) if found.get(c)
                          else F.col(f"`{c}`") for c in texts.columns])


def read_csv_texts(spark: SparkSession, path) -> DataFrame:
    """Any CSV files with a header, as one table of text columns."""
    return spark.read.options(**READ_OPTIONS | {"mode": "PERMISSIVE"}).csv(path)


def read_csv_inferred(spark: SparkSession, path) -> DataFrame:
    """Any CSV files with a header, as one table with column names and types taken from the data."""
    return infer_types(read_csv_texts(spark, path))
