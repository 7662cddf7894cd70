"""Mix documents to target shares of tokens by iterative proportional fitting.

Tokens are summed per cell, a combination of source, language and topic.  The
cells' weights are scaled to each dimension's targets in turn until all of
them hold together.  A document is then kept with the ratio of its cell's
weight to its cell's tokens as probability, so the sample's expected shares
are the targets.  Cells too scarce for that are kept whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.session import stored

#: Fitting stops once no share is further from its target, relative to it.
TOLERANCE = 0.001

#: Targets that the cells can meet need a few rounds.  Targets that contradict
#: each other never settle, and fitting ends after this many.
MAX_ROUNDS = 25

#: Cells that fall short of their weight and are kept whole hold at most this
#: share of all tokens together.  They cannot shrink the sample of the others.
SCARCE_SHARE = 0.01


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares that flatten a dimension: its natural shares to a ``power``.

    1 keeps the natural shares, 0 makes all values equal.
    """
    natural = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("t"))
    total = natural.agg(F.sum("t").alias("t"))
    return natural.select(dimension, (F.col("t") / total.scalar()).alias("target"))


def fit_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> tuple[DataFrame, float]:
    """Scale the cells' tokens until every dimension has its target shares.

    ``cells`` has ``tokens`` and one column per dimension without NULL;
    ``targets`` maps each dimension to a table of its values and their
    ``target`` shares.  Returns the cells with their ``weight``, a share of the
    whole, and how far at most a share was off its target in the last round,
    relative to the share.  Values that no target names get no weight.  If the
    targets contradict each other, the last dimension's hold and the others come
    close.
    """
    cells = cells.where("tokens > 0")
    total = cells.agg(F.sum("tokens").cast("double").alias("t"))
    cells = stored(cells.withColumn("weight", F.col("tokens") / total.scalar()), "mixing-cells")
    targets = {dimension: stored(table, "mixing-targets") for dimension, table in targets.items()}
    most = 0.0
    for _ in range(MAX_ROUNDS):
        off = F.lit(0.0)
        cells = cells.drop("off")
        for dimension, table in targets.items():
            now = cells.groupBy(dimension).agg(F.sum("weight").alias("now"))
            factors = table.join(now, dimension).select(dimension, (F.col("target") / F.col("now")).alias(f"by_{dimension}"))
            cells = cells.join(factors, dimension).withColumn("weight", F.col("weight") * F.col(f"by_{dimension}"))
            off = F.greatest(off, F.abs(F.col(f"by_{dimension}") - 1))
        cells = stored(cells.withColumn("off", off).drop(*[f"by_{d}" for d in targets]), "mixing-cells")
        most = cells.agg(F.max("off")).first()[0] or 0.0
        if most <= tolerance:
            break
    return cells.drop("off"), most


def _full_rate(fitted: DataFrame) -> float | None:
    """The rate from which on cells are kept whole: the highest one outside the scarce cells.

    Cells are summed by steps of one percent in their rate, so however many
    there are, few rows are compared.
    """
    steps = fitted.where("rate > 0").groupBy(F.floor(F.log("rate") * 100).alias("step")).agg(
        F.max("rate").alias("rate"), F.sum("tokens").alias("tokens")).collect()
    spare = SCARCE_SHARE * sum(step["tokens"] for step in steps)
    for step in sorted(steps, key=lambda step: -step["rate"]):
        spare -= step["tokens"]
        if spare < 0:
            return step["rate"]
    return None


def mix_documents(docs: DataFrame, dimensions: dict[str, Column], tokens: Column, powers: dict[str, float],
                  id_col: str = "doc_id", carry: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """Decide which documents a mixture with tempered shares keeps.

    ``dimensions`` names the expressions to balance, ``tokens`` measures a
    document, and ``powers`` says how far each dimension is flattened.  The
    sample is the largest that meets the targets without repeating a document,
    but for the scarcest cells (``SCARCE_SHARE``): those are kept whole, below
    their targets, and the others keep their proportions.

    Returns one row per input row: ``id_col``, the ``carry`` columns, the
    dimensions (NULL as the empty string), ``n_tokens``, ``probability``,
    ``sampled`` and ``off_target``, the same in all rows: how far a share of the
    fitted weights is off its target at most (over ``TOLERANCE`` if the targets
    contradict each other).  The choice depends on the id and ``seed`` alone, so a rerun
    makes the same one, and rows that repeat an id share it.  Documents
    without tokens weigh nothing and are kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), *[F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)],
                       *[F.coalesce(value.cast("string"), F.lit("")).alias(name) for name, value in dimensions.items()],
                       F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"))
    if not carry:  # narrow rows: measure each text once, not again for the decision
        rows = stored(rows, "measured-documents")
    cells = stored(rows.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens")), "token-cells")
    targets = {name: tempered_targets(cells.where("tokens > 0"), name, powers[name]) for name in dimensions}
    fitted, off_target = fit_weights(cells, targets)
    fitted = fitted.withColumn("rate", F.col("weight") / F.col("tokens"))
    full = F.lit(_full_rate(fitted)).cast("double")
    rates = fitted.select(*dimensions, F.least(F.lit(1.0), F.col("rate") / full).alias("rate"))
    drawn = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    probability = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(1.0)
    return rows.join(rates, list(dimensions), "left").select(
        F.col("id").alias(id_col), *[F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)], *dimensions,
        "n_tokens", probability.alias("probability"), (drawn < probability).alias("sampled"),
        F.lit(off_target).alias("off_target"))
