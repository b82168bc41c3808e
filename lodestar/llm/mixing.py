"""Mix the sources of a corpus to target weights, dealt over output shards.

Every source is dealt into a fixed number of random blocks of documents. A source
whose target exceeds its size is taken several times as a whole; the rest of the
target is filled with blocks in random order. A splitting tree then divides the
sources' exact numbers of blocks among the shards: each node gives half of its
blocks to each side, as many of every source as a random draw without replacement
would. The blocks are drawn in turn for the shards, and a random order inside each
shard is part of the result. All draws are hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.tables import read_documents, words_of

#: Random blocks in each source; a source's share is exact to less than one block.
BLOCKS = 2048
#: No document is taken more often than this.
MOST_COPIES = 3
#: The tree has so many levels, and two to this power shards.
TREE_LEVELS = 4


def _uniform(*what: Column | str) -> Column:
    """A number above 0 and below 1 that depends on nothing but its arguments."""
    return (F.pmod(F.xxhash64(*what), F.lit(1 << 40)) + 0.5) / float(1 << 40)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the total size by weight; no target exceeds MOST_COPIES times its source.

    Takes and returns one row per source with columns source, weight and size, and
    adds ``target``. What a capped source can't take goes to the others by weight.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    most = MOST_COPIES * F.col("size")
    # Sources fill up in this order; the level is the size per weight if all before are full.
    left = F.sum("size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sizes.withColumn("level", left / weight).withColumn("full", F.col("level") * F.col("weight") >= most)
    level = F.min(F.when(~F.col("full"), F.struct(F.col("size") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.withColumn("target", F.when(F.col("full"), most.cast("double")).otherwise(level * F.col("weight"))).drop("level", "full")


def _chosen_blocks(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """How often each block of each source is taken, in columns source, block, copies."""
    order = F.sort_array(F.collect_list(F.struct(F.xxhash64("block", F.lit(seed)).alias("draw"), "block", "size")))
    listed = blocks.groupBy("source").agg(order.alias("blocks"), F.sum("size").alias("total"))
    joined = listed.join(targets.select(F.col("source").alias("s"), "target"), F.col("source").eqNullSafe(F.col("s")))
    whole = F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total") + 1e-9)).otherwise(0)
    # A source that is taken as often as allowed gives no further block, not even an empty one.
    rest = F.when(F.col("whole") < MOST_COPIES, F.col("target") - F.col("whole") * F.col("total") + 1e-6).otherwise(-1.0)
    start = F.struct(F.lit(0).cast("long").alias("taken"), F.array().cast("array<long>").alias("blocks"))

    def fill(state: Column, block: Column) -> Column:
        taken = state["taken"] + block["size"]
        more = F.struct(taken.alias("taken"), F.array_append(state["blocks"], block["block"]).alias("blocks"))
        return F.when(taken <= rest, more).otherwise(state)

    filled = joined.withColumn("whole", whole).withColumn("extra", F.aggregate("blocks", start, fill)["blocks"])
    single = filled.select("source", "whole", "extra", F.explode("blocks.block").alias("block"))
    return single.select("source", "block", (F.col("whole") + F.array_contains("extra", F.col("block")).cast("int")).alias("copies"))


def _split(quotas: DataFrame, seed: int) -> DataFrame:
    """Divide every source's number of blocks among the shards; returns source, shard and n."""
    # One row per node holds all sources' quotas.
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("quotas"))
    nodes = nodes.withColumn("node", F.lit(1))
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["n"])
    for _ in range(TREE_LEVELS):
        start = F.struct(
            total.alias("here"), F.floor(total / 2).alias("wanted"), F.array().cast("array<long>").alias("left")
        )

        def draw(state: Column, quota: Column) -> Column:
            """How many of this source's blocks are among the wanted ones: hypergeometric, in its normal form."""
            here, wanted, n = state["here"], state["wanted"], quota["n"]
            share = F.when(here > 0, wanted / here).otherwise(0.0)
            spread = F.when(here > 1, n * share * (1 - share) * (here - n) / (here - 1)).otherwise(0.0)
            what = (F.col("node"), quota["source"], F.lit(seed))
            normal = F.sqrt(-2 * F.log(_uniform(*what, F.lit(1)))) * F.cos(6.283185307179586 * _uniform(*what, F.lit(2)))
            picked = F.round(n * share + normal * F.sqrt(F.greatest(spread, F.lit(0.0)))).cast("long")
            picked = F.least(F.greatest(picked, wanted - (here - n), F.lit(0)), n, wanted)
            return F.struct(
                (here - n).alias("here"), (wanted - picked).alias("wanted"), F.array_append(state["left"], picked).alias("left")
            )

        nodes = nodes.withColumn("left", F.aggregate("quotas", start, draw)["left"])
        side = lambda take: F.transform("quotas", lambda q, i: F.struct(q["source"].alias("source"), take(q["n"], F.get("left", i)).alias("n")))
        halves = F.array(
            F.struct((2 * F.col("node")).alias("node"), side(lambda n, left: left).alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), side(lambda n, left: n - left).alias("quotas")),
        )
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.quotas", "half.node")
    shard = F.col("node") - (1 << TREE_LEVELS)
    return nodes.select(shard.alias("shard"), F.explode("quotas").alias("q")).select("shard", "q.source", "q.n")


def mix_sources(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Decide how often and where in the mix every document is taken.

    Sources in ascending order weigh 1, 2, 3, 1, ..., a missing source last. All
    input columns are returned, and ``size`` (words), ``source_size``, ``target`` (words
    of the source in the mix) and ``places``: one (shard, position) for each time the
    document is taken, at most three. Positions order a shard's documents at random.
    Documents without words and rows that repeat are dealt like all others. Input
    columns named like the new ones are replaced.
    """
    docs = documents.withColumns(
        {
            "__source": F.col(source_col),
            "size": F.size(words_of(F.col(text_col))).cast("long"),
            "__block": F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(BLOCKS)),
        }
    ).drop("source_size", "target", "places")
    blocks = docs.groupBy(F.col("__source").alias("source"), F.col("__block").alias("block"))
    blocks = blocks.agg(F.sum("size").alias("size"))
    sizes = blocks.groupBy("source").agg(F.sum("size").alias("size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    targets = source_targets(sizes.withColumn("weight", (rank - 1) % 3 + 1))

    taken = _chosen_blocks(blocks, targets, seed)
    quotas = taken.groupBy("source").agg(F.sum("copies").alias("n"))
    shards = _split(quotas, seed).withColumnRenamed("source", "s")
    up_to = F.sum("n").over(Window.partitionBy("s").orderBy("shard"))
    shards = shards.withColumns({"last": up_to, "first": up_to - F.col("n") + 1}).where("n > 0")
    shards = shards.groupBy("s").agg(F.sort_array(F.collect_list(F.struct("last", "shard"))).alias("shards"))
    copies = taken.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    turn = F.row_number().over(Window.partitionBy("source").orderBy(F.xxhash64("block", "copy", F.lit(seed)), "block", "copy"))
    dealt = copies.withColumn("turn", turn).join(shards, F.col("source").eqNullSafe(F.col("s")))
    shard = F.get(F.filter("shards", lambda x: x["last"] >= F.col("turn")), F.lit(0))["shard"]
    dealt = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("copy", shard.alias("shard")))).alias("drawn"))

    # Every block with documents has a row here, drawn or not: the only table that documents meet.
    known = targets.select(F.col("source").alias("t"), F.col("size").alias("source_size"), "target")
    table = blocks.select("source", "block").join(known, F.col("source").eqNullSafe(F.col("t")))
    dealt = dealt.select(F.col("source").alias("d"), F.col("block").alias("b"), "drawn")
    table = table.join(dealt, F.col("source").eqNullSafe(F.col("d")) & (F.col("block") == F.col("b")), "left")
    table = table.select(F.col("source").alias("__s"), F.col("block").alias("__b"), "source_size", "target", F.col("drawn").alias("__drawn"))
    placed = docs.join(table, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__block") == F.col("__b")))
    position = lambda copy: F.xxhash64(F.col(id_col), copy, F.lit(seed))
    place = lambda d: F.struct(d["shard"].alias("shard"), position(d["copy"]).alias("position"))
    none = F.array().cast("array<struct<copy:bigint,shard:int>>")
    places = F.transform(F.coalesce(F.col("__drawn").cast("array<struct<copy:bigint,shard:int>>"), none), place)
    return placed.withColumn("places", places).drop("__source", "__block", "__s", "__b", "__drawn")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    mixed = mix_sources(read_documents(spark, sf_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"))
