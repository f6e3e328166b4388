"""A hash tree over a dataset, with which anyone can prove that a row belongs to it unchanged.

Every row is a leaf. Within a group, each run of ``width`` consecutive nodes has one parent, the hash
of their hashes, up to one root a group; the groups' roots, in order, are likewise hashed up to the root of
the dataset. Every built level is stored as rows that name their parent.

A recursive query then climbs from the leaves to the root. At each node it appends the hashes of
the siblings to the proof and folds the leaf's hash with them. Leaves of one run meet the same nodes above
it, so they climb in one row, each with its own hash: the data that climbs is a sixteenth of a row a leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.ranks import number_rows
from tillsight.session import materialize
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

TOP = -1  # the number of the tree over the groups' roots

# {runs}: first parents, each with its leaves' hashes so far; {nodes}: all higher nodes, each with its children's
# hashes. A row's place is its index among its siblings. What climbs is binary, half as long as digits.
CLIMB = """
with recursive climb(run, parent, place, siblings, hashes) as (
  select node, parent, place, cast('' as binary), hashes from {runs}
  union all
  select c.run, n.parent, n.place,
    concat(c.siblings, unhex(array_join(filter(n.children, (child, i) -> i != c.place), ''))),
    transform(c.hashes, h -> unhex(sha2(array_join(
      transform(n.children, (child, i) -> if(i = c.place, lower(hex(h)), child)), ''), 256)))
  from climb c join {nodes} n on c.parent = n.node
)
select run, lower(hex(siblings)) as above, hashes from climb where parent is null
"""


def row_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: for each column its length in bytes, a colon and its text, or '-' if null."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


@contextmanager
def unlimited_recursion(spark: SparkSession):
    """Lets recursive queries return any number of rows."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def link(nodes: DataFrame, level: int, width: int, trees: int) -> DataFrame:
    """Adds ``node``, ``parent`` and ``place``; a group's root has its parent in the top tree, the last root none."""
    def name(tree, level, position) -> Column:
        return F.concat_ws("/", tree, F.lit(level), position)

    def above(n: str) -> Column:
        return F.expr(f"{n} div {width}")

    own = F.col("size") > 1
    top = (F.col("tree") != TOP) & (F.lit(trees) > 1)
    return nodes.select(
        "*", name(F.col("tree"), level, F.col("position")).alias("node"),
        F.when(own, name(F.col("tree"), level + 1, above("position")))
        .when(top, name(F.lit(TOP), 1, above("tree"))).alias("parent"),
        F.when(own, F.col("position") % width).otherwise(F.col("tree") % width).cast("int").alias("place"))


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """The next level over nodes (tree, position, size, hash); ``size`` counts a tree's nodes on a level."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "hash")))
    grown = nodes.where("size > 1").groupBy("tree", F.expr(f"position div {width}").alias("position")).agg(
        F.expr(f"ceil(first(size) / {width})").alias("size"), F.transform(ordered, lambda n: n["hash"]).alias("children"))
    return grown.withColumn("hash", F.sha2(F.array_join("children", ""), 256))


def build_proofs(rows: DataFrame, group: str, order: str, width: int = 16) -> tuple[DataFrame, str | None]:
    """Prove every row of ``rows``, whose column ``leaf`` holds its hash, and return the dataset's root too.

    Groups are ordered by ``group`` (null first), leaves by ``order``, then ``leaf``. Where the column
    ``received`` is not null, it is the leaf's hash as someone else computed it; the climb starts from it.

    Adds ``subroot`` (its group's root), ``siblings`` (all hashes of the proof joined, from leaf to root) and
    ``folded_root`` (the root that follows from the received hash and the siblings: another than the
    returned one if the row was changed). Repeated rows are leaves of their own. An empty table gives no
    rows and no root. ``rows`` is read once.
    """
    spark = rows.sparkSession
    names = rows.columns
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), "leaf", F.struct(*names).alias("row"))
    placed = number_rows(leaves, ["group"], ["order", "leaf"])
    sizes = number_rows(placed.groupBy("group").agg(F.count(F.lit(1)).alias("size")), [], ["group"], "tree")
    sizes = materialize(sizes)
    trees, largest = sizes.agg(F.count(F.lit(1)), F.max("size")).first()
    if not trees:
        nothing = F.lit(None).cast("string")
        return rows.select("*", *[nothing.alias(c) for c in ("subroot", "siblings", "folded_root")]), None

    # The first parents keep their leaves. A group's only leaf is its root itself.
    sizes = sizes.withColumnRenamed("group", "of_group")
    run = F.array_sort(F.collect_list(F.struct("position", "row")))
    runs = (placed.join(sizes, F.col("group").eqNullSafe(F.col("of_group")))
            .groupBy("tree", F.expr(f"position div {width}").alias("position"))
            .agg(F.first("size").alias("leaves_in_tree"), F.transform(run, lambda n: n["row"]).alias("leaves")))
    only = F.col("leaves_in_tree") == 1
    joined = F.array_join(F.transform("leaves", lambda row: row["leaf"]), "")
    runs = materialize(link(runs.select(
        "tree", "position", F.expr(f"ceil(leaves_in_tree / {width})").alias("size"), "leaves", only.alias("only"),
        F.when(only, joined).otherwise(F.sha2(joined, 256)).alias("hash")), 1, width, trees))

    levels, roots = [], [runs.where("size = 1").select("tree", "hash")]
    below, size, level = runs, -(-largest // width), 1
    while size > 1:
        level += 1
        below = materialize(link(parents(below, width), level, width, trees))
        levels.append(below)
        roots.append(below.where("size = 1").select("tree", "hash"))
        size = -(-size // width)
    subroots = roots[0]
    for found in roots[1:]:
        subroots = subroots.unionByName(found)
    subroots = materialize(subroots)
    below = subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("position"), F.lit(trees).alias("size"), "hash")
    size, level = trees, 0
    while size > 1:
        level += 1
        below = materialize(link(parents(below, width), level, width, trees))
        levels.append(below)
        size = -(-size // width)
    root = below.select("hash").first()["hash"]

    nodes = spark.createDataFrame([], "node string, parent string, place int, children array<string>")
    for built in levels:
        nodes = nodes.unionByName(built.select(*nodes.columns))

    def fold(row: Column, i: Column) -> Column:
        own = F.coalesce(row["received"], row["leaf"]) if "received" in names else row["leaf"]
        run = F.transform("leaves", lambda other, j: F.when(i == j, own).otherwise(other["leaf"]))
        return F.when(F.col("only"), own).otherwise(F.sha2(F.array_join(run, ""), 256))

    started = runs.select("node", "parent", "place", F.transform("leaves", lambda row, i: F.unhex(fold(row, i))).alias("hashes"))
    with unlimited_recursion(spark):
        climbed = materialize(spark.sql(CLIMB, runs=started, nodes=materialize(nodes)))
    others = F.filter("leaves", lambda other, j: j != F.col("i"))
    proof = F.concat(F.array_join(F.transform(others, lambda other: other["leaf"]), ""), "above")
    proved = runs.select("node", "tree", "leaves").join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
    return proved.join(climbed, F.col("node") == F.col("run")).select(
        "subroot", "leaves", "above", "hashes", F.posexplode("leaves").alias("i", "row")).select(
        "row.*", "subroot", proof.alias("siblings"),
        F.lower(F.hex(F.get("hashes", F.col("i")))).alias("folded_root")), root
