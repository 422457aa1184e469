"""URL filtering by rules, and by gradient-boosted trees where no rule applies.

A rule names a host and the start of a path; it holds for the host and all its subdomains, and the longest that fits wins.
The trees learn which URLs the rules block, from lexical features: lengths, depth, share of digits, entropy, numbers of
parameters, and the share of all URLs with the same suffix that is blocked. URLs that no rule decides count as allowed, at a
lower weight: a rule for one folder of a host says little about its other folders, so such URLs are blocked only if they
look more like blocked URLs than like the rest. Null URLs and those without ``://`` have an empty host and path. If the rules
block nothing, or everything, URLs that no rule decides are allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from climaframe.llm.frames import checkpointed

#: At most about this many URLs are trained on, chosen by a hash.
SAMPLE_URLS = 20_000
#: URLs of the general block rate that a suffix's own record is weighed against.
SUFFIX_WEIGHT = 20
#: Weight of a URL that no rule decides, as an example of an allowed one.
UNDECIDED_WEIGHT = 0.5
#: Fewest examples in a leaf, so that single URLs are not learned by heart.
LEAST_EXAMPLES = 20
FEATURES = ["length", "host_length", "labels", "depth", "digits", "hyphens", "entropy", "parameters", "encoded", "suffix_blocked"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and path of a URL."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _ratio(text: str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: str) -> Column:
    """Bits per character."""
    letters, n = F.split(text, ""), F.greatest(F.length(text), F.lit(1))
    share = lambda c: (n - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.filter(letters, lambda c: c != "")), F.lit(0.0), lambda a, c: a - share(c) * F.log2(share(c)))


def with_features(rows: DataFrame) -> DataFrame:
    """``rows`` (``url``, ``host``, ``path``) with the lexical features, and ``suffix``, the last two labels of the host."""
    rows = rows.withColumn("_url", F.coalesce("url", F.lit("")))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return rows.withColumns({
        "suffix": F.substring_index("host", ".", -2), "length": F.length("_url").cast("double"),
        "host_length": F.length("host").cast("double"), "labels": count("host", r"\."), "depth": count("path", "/[^/]"),
        "digits": _ratio("_url", "[0-9]"), "hyphens": count("_url", "-"), "entropy": _entropy("_url"),
        "parameters": count("_url", "[?&][^=&#]+="), "encoded": count("_url", "%[0-9A-Fa-f]{2}")}).drop("_url")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``.
    ``rules``: host, start of path, and ``allow`` or ``block``."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule = ruled = F.lit(None).cast("string")
    for at, start, verdict in sorted(rules, key=lambda x: len(x[0] + x[1])):
        fits = ((F.col("host") == at) | F.col("host").endswith(f".{at}")) & F.col("path").startswith(start)
        rule, ruled = F.when(fits, at + start).otherwise(rule), F.when(fits, verdict).otherwise(ruled)
    rows = checkpointed(with_features(rows.withColumn("rule", rule).withColumn("ruled", ruled)))
    rows = rows.withColumns({"label": F.coalesce((F.col("ruled") == "block").cast("double"), F.lit(0.0)),
                             "weight": F.when(F.col("ruled").isNull(), UNDECIDED_WEIGHT).otherwise(1.0)})
    sizes = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("blocked")).first()
    if not 0 < sizes.blocked < sizes.n:
        return rows.withColumn("verdict", F.coalesce("ruled", F.lit("allow")))
    general = sizes.blocked / sizes.n
    suffixes = rows.groupBy("suffix").agg(
        ((F.sum("label") + SUFFIX_WEIGHT * general) / (F.count("*") + SUFFIX_WEIGHT)).alias("suffix_blocked"))
    rated = lambda frame: VectorAssembler(inputCols=FEATURES, outputCol="features").transform(frame.join(suffixes, "suffix"))
    sample = checkpointed(rated(rows.filter(F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_003)) < SAMPLE_URLS / sizes.n * 1_000_003))
                          .select("features", "label", "weight"))
    model = GBTClassifier(weightCol="weight", maxIter=15, maxDepth=4, minInstancesPerNode=LEAST_EXAMPLES, seed=7).fit(sample)
    blocked = vector_to_array("probability")[1] > 0.5
    return model.transform(rated(rows)).withColumn("verdict", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")))
