"""Propagate land area through successive transition matrices built from crosstab flows.

Flows have ``run_id``, ``model_year``, ``from_label``, ``to_label`` and a positive ``area_km2``, one
row per pair and year. Each step distributes a label's area in proportion to its outgoing flows; a
label with no outgoing flows retains its area.

A step is a sparse matrix product, implemented as a join and a sum. Products are associative, so
each iteration doubles the steps a matrix covers: forty years take six iterations, for all runs
together. Finished runs are filtered out so they are not reshuffled while longer runs continue.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.joins import join_summary
from landledger.operators.series import year_window
from landledger.storage.scratch import checkpoint
from landledger.vocabulary import RUN_YEAR_KEY

# Short, repeated query plans can reuse generated code, unlike a single long plan.
PASSES_PER_CHECKPOINT = 2

# In each matrix pair, a left entry is keyed by both its source ('leaving') and its target
# ('arriving'). A right entry is keyed by its source ('onward').
FLOW_ROLES_SQL = """inline(array(
    if(step % 2 = 0, named_struct('role', 'leaving', 'label', from_label), NULL),
    if(step % 2 = 0, named_struct('role', 'arriving', 'label', to_label), NULL),
    if(step % 2 = 1, named_struct('role', 'onward', 'label', from_label), NULL)))"""


def trace_flows(flows: DataFrame) -> DataFrame:
    """Trace the area of each ``origin`` label from a run's first year through all its years."""
    flows = checkpoint(flows)
    steps = checkpoint(
        flows.select(*RUN_YEAR_KEY)
        .distinct()
        .withColumn("step", F.row_number().over(year_window("run_id")) - 1)
        .withColumn(
            "n_steps", F.count("*").over(Window.partitionBy("run_id")).cast("int")
        )
    )
    # Normalize every matrix except the first, so that the product is in units of area.
    outflow = F.sum("area_km2").over(Window.partitionBy(*RUN_YEAR_KEY, "from_label"))
    weight = F.col("area_km2") / F.when(F.col("step") > 0, outflow).otherwise(1)
    keys = ["run_id", "n_steps", "step"]
    step_flows = flows.join(steps, list(RUN_YEAR_KEY))
    matrices = step_flows.select(
        *keys, "from_label", "to_label", weight.alias("weight")
    )

    last_step = steps.agg(F.max("step")).first()[0] or 0
    finished = []
    for iteration in range(last_step.bit_length()):
        if iteration and iteration % PASSES_PER_CHECKPOINT == 0:
            matrices = checkpoint(matrices)
            is_finished = F.col("n_steps") <= 2**iteration
            finished.append(matrices.where(is_finished))
            matrices = matrices.where(~is_finished)
        matrices = _multiply_adjacent_matrices(matrices, keys)
    renames = {"from_label": "origin", "to_label": "label", "weight": "area_km2"}
    products = reduce(DataFrame.union, finished, matrices)
    return products.select("run_id", *renames, "n_steps").withColumnsRenamed(renames)


def project_flows(flows: DataFrame, n_steps: int) -> DataFrame:
    """Project area per label and step by applying a run's only year of flows ``n_steps`` times."""
    if n_steps < 1:
        raise ValueError(f"A projection needs at least one step, not {n_steps}")
    flows = checkpoint(flows)
    keys = list(RUN_YEAR_KEY)
    shares = _compute_transition_shares(flows, flows.select(*keys).distinct())
    transition = shares.select(
        *keys, "from_label", "to_label", F.col("share").alias("weight")
    )
    areas = flows.groupBy(*keys, F.lit(0).alias("step"), "to_label").agg(
        F.sum("area_km2").alias("weight")
    )
    # Repeated squaring: the transition matrix advances by the number of steps computed so far.
    for stride in (2**power for power in range(n_steps.bit_length())):
        areas = checkpoint(areas)
        transition = checkpoint(transition)
        shifted = areas.withColumn("step", F.col("step") + stride).where(
            F.col("step") <= n_steps
        )
        areas = areas.union(_multiply_matrices(shifted, transition, keys, row="step"))
        transition = _multiply_matrices(transition, transition, keys)
    renames = {"to_label": "label", "weight": "area_km2"}
    projected = areas.where(F.col("step") > 0).withColumnsRenamed(renames)
    return projected.select("run_id", "step", "label", "model_year", "area_km2")


def _compute_transition_shares(flows: DataFrame, years: DataFrame) -> DataFrame:
    """Add each flow's ``share`` of its source's outflow. Labels with none get a self-loop of 1."""
    join_keys = [*RUN_YEAR_KEY, "from_label"]
    outflows = flows.groupBy(*join_keys).agg(F.sum("area_km2").alias("leaving_km2"))
    label = F.explode(F.array("from_label", "to_label")).alias("from_label")
    return (
        years.join(flows.select("run_id", label).distinct(), "run_id")
        .join(join_summary(flows, outflows, join_keys), join_keys, "left")
        .withColumn("to_label", F.coalesce("to_label", "from_label"))
        .withColumn(
            "share", F.coalesce(F.col("area_km2") / F.col("leaving_km2"), F.lit(1.0))
        )
    )


def _multiply_matrices(
    left: DataFrame, right: DataFrame, keys: list[str], row: str = "from_label"
) -> DataFrame:
    """Multiply ``weight`` matrices with matching keys. Unmatched left entries pass through."""
    factors = right.select(*keys, "from_label", "to_label", "weight")
    factors = factors.toDF(*keys, "to_label", "target", "factor")
    return _sum_path_weights(left.join(factors, [*keys, "to_label"], "left"), keys, row)


def _multiply_adjacent_matrices(matrices: DataFrame, keys: list[str]) -> DataFrame:
    """Multiply each matrix with an even ``step`` by the next, if any, and halve the step numbers.

    A single aggregation collects each label's incoming and outgoing entries, so unlike a self-join
    this scans the input once. A label with no row in a normalized matrix retains its area.
    """
    incoming = (
        "collect_list(struct(from_label, weight)) FILTER (WHERE role = 'arriving')"
    )
    outgoing = "collect_list(struct(to_label target, weight factor)) FILTER (WHERE role = 'onward')"
    needs_self_loop = "step > 0 AND NOT any(role = 'leaving')"
    self_loop = (
        f"if({needs_self_loop}, array(struct(label from_label, 1D weight)), array())"
    )
    paths = (
        matrices.selectExpr("*", FLOW_ROLES_SQL)
        .where("role IS NOT NULL")
        .withColumn("step", F.shiftright("step", 1))
        .groupBy(*keys, "label")
        .agg(F.expr(f"{incoming} || {self_loop}"), F.expr(outgoing))
        .toDF(*keys, "to_label", "arriving", "onward")
        .select(*keys, "to_label", "onward", F.inline("arriving"))
        .select("*", F.inline_outer("onward"))
    )
    return _sum_path_weights(paths, keys, "from_label")


def _sum_path_weights(paths: DataFrame, keys: list[str], row: str) -> DataFrame:
    return (
        paths.groupBy(*keys, row, F.coalesce("target", "to_label").alias("to_label"))
        .agg(F.sum(F.col("weight") * F.coalesce("factor", F.lit(1.0))).alias("weight"))
        .where(F.col("weight") > 0)
    )
