"""Standing in a network, where links to well-connected nodes count for more."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecat.sources.storage import materialize


def influence(bonds: DataFrame, damping: float = 0.85, error: float = 2e-5) -> DataFrame:
    """Solve the nodes' equations: ``1 - damping`` plus ``damping`` times what their neighbours pass on.

    ``bonds`` has ``a, b, bond``, each link in both directions. A node passes its
    influence on in proportion to its bonds. Returns ``node, influence``.

    The links being mutual, the Chebyshev method applies: each step adds to the plain
    update a part of the step before, which takes about a quarter of the steps. It
    ends when no equation is off by more than ``error`` times its constant; then no
    influence is off by more than ``error`` times itself, however the network looks.
    Every step is written, so a lost executor repeats one step at most.
    """
    names = materialize(bonds.select(F.col("a").alias("node")).distinct().withColumn("id", F.monotonically_increasing_id()), "influence-nodes")
    sums = bonds.groupBy("b").agg(F.sum("bond").alias("total"))
    links = bonds.join(sums, "b").join(names.select(F.col("node").alias("a"), F.col("id").alias("to")), "a")
    links = links.join(names.select(F.col("node").alias("b"), F.col("id").alias("from")), "b")
    links = materialize(links.select("from", "to", (damping * F.col("bond") / F.col("total")).alias("share")), "influence-links")
    state = names.select("id", F.lit(1.0).alias("x"), F.lit(0.0).alias("before"))
    weight, step, constant = 1.0, 0, 1 - damping
    while True:
        passed = links.join(state.select(F.col("id").alias("from"), "x"), "from")
        passed = passed.groupBy(F.col("to").alias("id")).agg((F.sum(F.col("share") * F.col("x")) + constant).alias("update"))
        moved = weight * (F.col("update") - F.col("before")) + F.col("before")
        after = state.join(passed, "id").select("id", moved.alias("x"), F.col("x").alias("before"), F.abs(F.col("update") - F.col("x")).alias("off"))
        state = materialize(after, "influence-step")
        off = state.agg(F.max("off")).first()[0]
        if off is None or off <= error * constant:
            # The values before this step are the ones whose equations were tested.
            return names.join(state, "id").select("node", F.col("before").alias("influence"))
        step += 1
        weight = 1 / (1 - damping**2 / 2) if step == 1 else 1 / (1 - damping**2 * weight / 4)
