"""Quality rules: fixed limits, then robust multivariate outliers.

Each text is described by a few statistics. Within a language and source, the
minimum-covariance-determinant estimate finds the centre and spread of the bulk
of the texts, untouched by outliers; a text too far from the centre by its
Mahalanobis distance is rejected. All of it is DataFrame expressions and
mergeable aggregates, so a source of any size is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.operators.lookup import lookup_table
from sunledger.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED = 0.5
# Share of a group whose covariance determinant is made small, and how often
# the estimate is improved; each step can only lower the determinant.
BULK, STEPS = 0.75, 4
# The bulk spreads less than all texts do: for four normal statistics, its
# covariance times this is theirs.
CONSISTENT = 1.4866
# Squared distance that 99.9 % of texts stay below, if four statistics are normal.
CUTOFF = 18.47
# Spread that each statistic has at least, so rare harmless symbols or a repeated
# line do not count as far out where most texts have none, while each statistic
# can still reject a text on its own.
LEAST_SPREAD = (0.15, 0.2, 0.2, 0.1)
# The estimate for all texts counts in each group as much as this many texts do.
COMMON = 10

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that the text has twice or more."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1))),
    ).otherwise(F.array().cast("array<bigint>"))
    return windows


def statistics(docs: DataFrame) -> DataFrame:
    """docs without text, with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all bigint)."""
    text = F.coalesce("text", F.lit(""))
    others = [c for c in docs.columns if c != "text"]
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, _SPACE, "") != "")
    rows = docs.select(*others, text.alias("text"), words.alias("words"), F.size(lines).alias("lines"), F.size(F.array_distinct(lines)).alias("distinct_lines"))
    rows = rows.withColumn("windows", _repeated_words(F.col("words")))
    # A window with its place, in order of its hash: equal windows become neighbours.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    found = F.col("placed")
    again = F.sort_array(F.transform(
        F.filter(found, lambda x, i: (x["h"] == F.get(found, i - 1)["h"]) | (x["h"] == F.get(found, i + 1)["h"])), lambda x: x["i"]
    ))
    rows = rows.withColumn("again", again)
    # Each window covers three words, less those that the next one covers too.
    covered = F.aggregate(
        F.transform("again", lambda at, i: F.least(F.coalesce(F.get("again", i + 1) - at, F.lit(3)), F.lit(3))), F.lit(0), lambda a, b: a + b
    )
    symbols = F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))
    return rows.select(
        *others,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", _SPACE, "")).cast("bigint").alias("word_chars"),
        symbols.cast("bigint").alias("n_symbols"),
        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def _vector() -> list[Column]:
    """Statistics on scales on which the bulk of texts is roughly normal."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / n),
        F.log1p(10 * F.col("n_symbols") / n),
        F.log1p(F.col("n_dup_lines").cast("double")) / 2,
        F.sqrt(F.col("n_repeat_words") / n),
    ]


def _moments(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Per group: count n, means m0.. and covariances c00, c10, c11.."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"), *(F.avg(f"x{i}").alias(f"m{i}") for i in range(size)),
        *((CONSISTENT * F.covar_pop(f"x{i}", f"x{j}")).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)),
    )


def _factored(sums: DataFrame, size: int) -> DataFrame:
    """sums with the Cholesky factor l00, l10, l11.. of the covariance, stored, as its terms build on each other."""
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    for i, j in pairs:
        known = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        rest = F.col(f"c{i}{j}") - known
        sums = sums.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2) if i == j else rest / F.col(f"l{j}{j}"))
    return sums.checkpoint()


def _blended(own: DataFrame, common: DataFrame, size: int) -> DataFrame:
    """Moments of each group, mixed with the common ones the more the fewer texts it has.

    The distance between the two centres adds to the spread, so a few texts of an
    unusual source are not rejected for their source; a text alone has no such
    company and is judged nearly as any other.
    """
    both = own.crossJoin(F.broadcast(common.select(*(F.col(c).alias(f"all_{c}") for c in common.columns if c[0] in "mc"))))
    share = COMMON / (F.col("n") + COMMON)
    mix = lambda c: (1 - share) * F.col(c) + share * F.col(f"all_{c}")
    apart = lambda i: F.col(f"m{i}") - F.col(f"all_m{i}")
    return both.select(
        "group_key", *(mix(f"m{i}").alias(f"m{i}") for i in range(size)),
        *((mix(f"c{i}{j}") + share * (1 - share) ** 2 * apart(i) * apart(j)).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)),
    )


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of x0.. from m0.. by forward substitution."""
    solved: list[Column] = []
    for i in range(size):
        rest = F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _beside(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """rows with the columns of their group; without keys, of the only one."""
    return rows.join(groups, keys) if keys else rows.crossJoin(groups)


def _robust(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Minimum-covariance-determinant estimate per group, from the texts nearest to the medians on.

    There is one row per language and source. These rows are sent to the texts
    as long as they are few, so that a large source stays spread over its tasks.
    """
    start = rows.groupBy(*keys).agg(
        *(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(size)),
        *((F.lit(1.0) if i == j else F.lit(0.0)).alias(f"l{i}{j}") for i in range(size) for j in range(i + 1)),
    )
    for _ in range(STEPS):
        near = _beside(rows, lookup_table(start), keys).withColumn("distance", _distance(size)).select(*rows.columns, "distance")
        limit = near.groupBy(*keys).agg(F.percentile_approx("distance", BULK, 1000).alias("limit"))
        start = _factored(_moments(_beside(near, lookup_table(limit), keys).where("distance <= limit"), keys, size), size)
    return start


def judge(docs: DataFrame) -> DataFrame:
    """Every row of docs without its text, with its statistics, base_failed and kept.

    base_failed: fewer than 50 words, or over half of them in repeated
    three-word windows. kept: neither that nor an outlier among the other texts
    of its language and source. NULL texts count as empty, NULL languages and
    sources as a group of their own. Columns of docs named like the results are replaced.
    """
    shared_dir(docs.sparkSession)
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    others = [c for c in docs.columns if c not in [*made, "text"]]
    packed = docs.select("text", "lang", "source", F.struct(*others).alias("row"))  # whatever else docs hold cannot clash
    rows = statistics(packed).withColumn("base_failed", failed)
    vector = _vector()
    size = len(vector)
    group = F.concat_ws("\u0001", F.coalesce(F.col("lang").cast("string"), F.lit("\u0002")), F.coalesce(F.col("source").cast("string"), F.lit("\u0002")))
    rows = rows.select("*", *(x.alias(f"x{i}") for i, x in enumerate(vector)), group.alias("group_key")).checkpoint()
    judged = rows.where(~F.col("base_failed"))
    names = [f"x{i}" for i in range(size)]
    own = _robust(judged.select("group_key", *names), ["group_key"], size)
    common = _robust(judged.select(*names), [], size)
    limits = lookup_table(_factored(_blended(own, common, size), size))
    kept = ~F.col("base_failed") & (F.coalesce(_distance(size), F.lit(0.0)) <= CUTOFF)
    return rows.join(limits, "group_key", "left").withColumn("kept", kept).select("row.*", *made)
