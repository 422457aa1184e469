"""Quality rules: fixed limits, then robust outliers among the documents of the same language and source.

Each document becomes a vector of transformed statistics. For every language and source, the mean and covariance of the
half of the documents that lie closest together are estimated by concentration: measure distances, keep the closest half,
estimate again (the minimum-covariance-determinant method). A document is rejected if its Mahalanobis distance to its group
is beyond the limit. Documents of a group too small for estimates are judged against those of their language, and of all
documents if that is small too. All of it is SQL expressions and grouped aggregates over rows of a few numbers; a group is never
gathered, whatever its size.

Null texts have no words and fail the base rules. Rows without a language or source form groups of their own. If there are
too few documents altogether, only the base rules reject any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from climaframe.llm.frames import checkpointed, small_side

WINDOW_WORDS = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
LEAST_GROUP = 50
CONCENTRATIONS = 4
#: Squared distance beyond which a document is an outlier.
LIMIT = 60.0
#: Smallest standard deviation of each statistic; groups of near-equal values would else reject everything else.
FLOORS = {"log_words": 0.3, "word_length": 0.3, "symbols": 0.02, "dup_lines": 0.03}
BLANKS = " \t\n\x0b\f\r"


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` with the base statistics of every whole text."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    rows = docs.select("doc_id", "lang", "source", words.alias("words"), lines.alias("lines"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"))
    # Hashes of words, then of windows of words, each in a column of its own: an expression inside a lambda function would
    # be computed again for every element.
    last = F.size("words") - WINDOW_WORDS
    window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW_WORDS)))
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn(
        "windows", F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), window)).otherwise(F.array().cast("array<long>")))
    # Most texts repeat no window; only the others are sorted to find which words are covered.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda i, k: F.coalesce(F.get("placed", i)["h"] == F.get("placed", i + k)["h"], F.lit(False))
    rows = rows.withColumn("placed", F.when(F.size("windows") > F.size(F.array_distinct("windows")), placed))
    repeated = F.array_sort(F.transform(F.filter(F.transform("placed", lambda x, i: F.struct(
        x["i"].alias("i"), (same(i, 1) | ((i > 0) & same(i, -1))).alias("twice"))), lambda x: x["twice"]), lambda x: x["i"]))
    rows = rows.withColumn("starts", repeated)
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end")), lambda a, i: F.struct(
        (a["n"] + i + WINDOW_WORDS - 1 - F.greatest(a["end"], i - 1)).alias("n"), (i + WINDOW_WORDS - 1).alias("end")), lambda a: a["n"])
    return rows.select("doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _with_inverse_factor(shape: DataFrame, n: int) -> DataFrame:
    """``shape`` (means ``m0``.., covariances ``c00``..) with the inverse of its Cholesky factor, ``w00``.."""
    entry = lambda name, i, j: F.col(f"{name}{i}{j}")
    for i in range(n):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - entry("l", i, k) * entry("l", j, k), range(j), entry("c", i, j))
            shape = shape.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / entry("l", j, j))
    for i in range(n):
        for j in range(i + 1):
            value = reduce(lambda a, k: a - entry("l", i, k) * entry("w", k, j), range(j, i), F.lit(1.0 if i == j else 0.0))
            shape = shape.withColumn(f"w{i}{j}", value / entry("l", i, i))
    return shape.select("_group", *(f"m{i}" for i in range(n)), *(f"w{i}{j}" for i in range(n) for j in range(i + 1)))


def _with_groups(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows``, each once for every ``_group`` whose estimates it takes part in. Groups share the columns ``by``, or the first
    of these, or none; ``_own`` is the narrowest of a row's groups that is large enough, null if none is."""
    last = len(by)
    keys = [f"_k{n}" for n in range(last + 1)]
    rows = checkpointed(rows.withColumns({key: F.xxhash64(F.lit(n), *(
        [F.to_json(F.struct(*by[:n]), {"ignoreNullFields": "false"})] if n else [])) for n, key in enumerate(keys)}))
    groups = level = checkpointed(rows.groupBy(*keys).agg(F.count("*").alias(f"_size{last}")))
    for n in reversed(range(last)):
        level = checkpointed(level.groupBy(*keys[:n + 1]).agg(
            F.sum(f"_size{n + 1}").alias(f"_size{n}"), F.min(f"_size{n + 1}").alias(f"_least{n}")))
        groups = groups.join(small_side(level.drop(*keys[:n])), keys[n])
    large = lambda n: F.col(f"_size{n}") >= LEAST_GROUP
    # A wider group is estimated only if a part of it is too small.
    used = [F.when(large(n) & (F.lit(True) if n == last else F.col(f"_least{n}") < LEAST_GROUP), F.col(keys[n])) for n in range(last + 1)]
    groups = checkpointed(groups.select(keys[last], F.coalesce(*(F.when(large(n), F.col(keys[n])) for n in reversed(range(last + 1)))).alias("_own"),
                                        F.array_compact(F.array(*used)).alias("_groups")))
    return rows.join(small_side(groups), keys[last]).drop(*keys).withColumn("_group", F.explode_outer("_groups")).drop("_groups")


def with_distances(rows: DataFrame, columns: dict[str, float], by: list[str]) -> DataFrame:
    """``rows`` with ``distance``: the squared robust distance of ``columns`` (with their smallest deviations) from the group
    that the columns ``by`` name, or from a wider one that shares fewer of them if that is small; null if all are."""
    names, kept = list(columns), rows.columns
    rows = _with_groups(rows, by)
    median = lambda c: F.percentile_approx(c, 0.5, 1000)
    # The first half: closest to the medians, each statistic measured by its own spread.
    centre = rows.groupBy("_group").agg(F.count("*").alias("size"), *(median(c).alias(f"m_{c}") for c in names),
                                        *((F.percentile_approx(c, 0.75, 1000) - F.percentile_approx(c, 0.25, 1000)).alias(f"s_{c}") for c in names))
    centre = small_side(checkpointed(centre.filter(f"size >= {LEAST_GROUP}").drop("size")))
    near = lambda c: F.pow((F.col(c) - F.col(f"m_{c}")) / F.greatest(F.col(f"s_{c}"), F.lit(columns[c])), F.lit(2.0))
    measured = rows.join(centre, "_group", "left").withColumn("distance", reduce(lambda a, b: a + b, map(near, names)))
    for _ in range(CONCENTRATIONS):
        measured = measured.select(*kept, "_own", "_group", "distance")
        half = small_side(checkpointed(measured.groupBy("_group").agg(median("distance").alias("half"))))
        closest = measured.join(half, "_group").filter(F.col("distance") <= F.col("half"))
        pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
        shape = closest.groupBy("_group").agg(
            *(F.avg(c).alias(f"m{i}") for i, c in enumerate(names)),
            *((F.covar_pop(names[i], names[j]) + (columns[names[i]] ** 2 if i == j else 0.0)).alias(f"c{i}{j}") for i, j in pairs))
        shape = small_side(checkpointed(_with_inverse_factor(checkpointed(shape), len(names))))
        axis = lambda i: reduce(lambda a, b: a + b, (F.col(f"w{i}{j}") * (F.col(names[j]) - F.col(f"m{j}")) for j in range(i + 1)))
        measured = rows.join(shape, "_group", "left").withColumn(
            "distance", reduce(lambda a, b: a + b, (F.pow(axis(i), F.lit(2.0)) for i in range(len(names)))))
    # The closest half is narrower than the whole; distances are scaled so that their median is that of a normal group.
    normal = len(names) * (1 - 2 / (9 * len(names))) ** 3
    scale = small_side(checkpointed(measured.groupBy("_group").agg(
        F.greatest(median("distance") / normal, F.lit(1.0)).alias("scale"))))
    measured = measured.filter(F.col("_own").eqNullSafe(F.col("_group")))
    return measured.join(scale, "_group", "left").withColumn("distance", F.col("distance") / F.col("scale")).select(*kept, "distance")


def judge(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``): the base statistics, ``base_failed`` and
    ``kept``."""
    rows = with_statistics(docs)
    words = F.greatest(F.col("n_words"), F.lit(1))
    rows = rows.withColumns({
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        "log_words": F.log1p("n_words"), "word_length": F.col("word_chars") / words,
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))), "dup_lines": F.sqrt(F.col("n_dup_lines") / words)})
    judged = with_distances(rows, FLOORS, ["lang", "source"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)).alias("kept"))
