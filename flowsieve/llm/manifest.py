"""Merkle manifest of a corpus: one hash that vouches for every document, and a proof for each.

Every row is a leaf. Per language the leaves stand in order of ``doc_id``, and
every eight consecutive nodes have a parent with the hash of their hashes, up to
one subroot. The subroots, in order of language, have the root above them in the
same way. A document's proof is the hashes beside its path to the root: with
them alone, anybody can tell whether a text still is the one in the manifest.

The tree is built level by level with group-bys of at most eight rows each. The
stored nodes name their parents, and a recursive query climbs from the leaves to
the root. Leaves of one parent share the path above it, so a row of the climb
holds up to eight leaves: each has its own folded hash, all have one list of
siblings.

Nulls are written as ``-``, so they differ from empty texts. A null ``doc_id`` or
language comes first in its order, equal ``doc_id`` stand in order of their
hashes, and repeated rows are leaves of their own. A single document is the root
itself, with an empty proof. An empty table has no leaves and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.setup import prepare

FAN_OUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars")
#: Tables of languages up to this many rows are broadcast; a dirty column may have more.
BROADCAST_LANGUAGES = 100_000
#: So are nodes above the leaves' parents, at most about 400 bytes each; of more, the climb joins them by a shuffle.
BROADCAST_NODES = 50_000
#: The tree above the subroots; the trees below have the numbers of their languages.
_TOP = -1
_BYTES = 32


def _hash(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _hash_of_hashes(hashes: Column) -> Column:
    """Hash of the lower-case digits of some hashes in a row."""
    return _hash(F.lower(F.hex(hashes)).cast("binary"))


def _joined(hashes: str) -> Column:
    return F.aggregate(hashes, F.lit(b""), lambda some, one: F.concat(some, one))


def _put(hashes: Column | str, place: Column, one: Column) -> Column:
    """Hashes in a row with another one in a place; an empty one leaves the others."""
    return F.overlay(hashes, one, place * _BYTES + 1, F.lit(_BYTES))


def _text(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _leaf(text: str) -> Column:
    values = [F.col(c).cast("string") for c in (*LEAF_COLUMNS, text)]
    return _hash(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v))
                            for v in values]).cast("binary"))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows with ``at``, their place in the order from 0; only the sizes of the sorted partitions meet in one task."""
    rows = rows.orderBy(*order).select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    sizes = rows.groupBy("part").agg(F.count("*").alias("size"), F.min("at").alias("least"))
    shifts = sizes.selectExpr("part", "sum(size) OVER (ORDER BY part) - size - least AS shift")
    return rows.join(F.broadcast(shifts), "part").withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def _linked(nodes: DataFrame, level: int, trees: int) -> DataFrame:
    """Nodes (tree, idx, width, digest, ...) with their own name, their parent's and their place under it.

    ``width`` is the number of nodes on their level of the tree. Subroots hang in the top tree, unless there is but one.
    """
    inner, top = F.col("width") > 1, (F.col("tree") != _TOP) & F.lit(trees > 1)

    def name(tree, at: int, idx: str) -> Column:
        return F.struct(F.lit(tree).cast("long").alias("tree") if tree == _TOP else F.col("tree"),
                        F.lit(at).alias("level"), F.expr(f"{idx} div {FAN_OUT}").alias("idx"))

    return nodes.select(
        "*", F.struct("tree", F.lit(level).alias("level"), "idx").alias("node"),
        F.when(inner, name("tree", level + 1, "idx")).when(top, name(_TOP, 1, "tree")).alias("parent"),
        F.when(inner, F.col("idx") % FAN_OUT).otherwise(F.col("tree") % FAN_OUT).cast("int").alias("place"))


def _grow(nodes: DataFrame, widest: int, level: int, trees: int) -> list[DataFrame]:
    """The levels above ``nodes`` up to the root of each tree, each stored."""
    levels = []
    while widest > 1:
        widest, level = -(-widest // FAN_OUT), level + 1
        runs = nodes.where("width > 1").groupBy("tree", F.expr(f"idx div {FAN_OUT}").alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("idx", "digest"))).alias("run_nodes"), F.first("width").alias("width"))
        nodes = runs.select("tree", F.col("run").alias("idx"), F.ceil(F.col("width") / FAN_OUT).alias("width"),
                            _joined("run_nodes.digest").alias("children"))
        nodes = _linked(nodes.withColumn("digest", _hash_of_hashes(F.col("children"))), level, trees).checkpoint()
        levels.append(nodes)
    return levels


_CLIMB = f"""
WITH RECURSIVE climb (parent, place, digest, subroot, siblings, run, leaves) AS (
  SELECT parent, place, digest, IF(width = 1, digest, NULL), X'', run, leaves FROM {{runs}}
  UNION ALL
  SELECT {{hint}} n.parent, n.place, n.digest, IF(c.subroot IS NULL AND n.width = 1, n.digest, c.subroot),
    concat(c.siblings, overlay(n.children PLACING X'' FROM c.place * {_BYTES} + 1 FOR {_BYTES})), c.run,
    transform(c.leaves, l -> named_struct('doc_id', l.doc_id, 'folded', unhex(sha2(CAST(lower(hex(
      overlay(n.children PLACING l.folded FROM c.place * {_BYTES} + 1 FOR {_BYTES}))) AS BINARY), 256))))
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node)
SELECT digest AS root, subroot, siblings, run, leaves FROM climb WHERE parent IS NULL
"""


def verify_documents(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check the texts found later against it.

    ``found_text`` names the column with each document's text as found; the
    manifest holds column ``text``. Returns per row doc_id, leaf, subroot, root,
    proof_sha256 (hash of the proof's hashes, from the leaf upwards),
    folded_root (the root that the found text leads to) and verified.
    """
    prepare(docs)
    spark = docs.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # a climb has rows for all documents
    leaves = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), _leaf("text").alias("leaf"),
                         _leaf(found_text).alias("found")).checkpoint()
    leaves = _numbered(leaves, F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("leaf"))
    languages = leaves.groupBy("lang").agg(F.min("at").alias("start"), F.count("*").alias("width"))
    languages = _numbered(languages, F.asc("start")).withColumnRenamed("at", "tree")
    trees, widest = languages.agg(F.count("*"), F.max("width")).first()
    languages = languages.withColumnRenamed("lang", "tree_lang")
    leaves = (leaves.join(F.broadcast(languages) if trees <= BROADCAST_LANGUAGES else languages,
                          F.col("lang").eqNullSafe(F.col("tree_lang")))
              .withColumn("idx", F.col("at") - F.col("start")))

    runs = leaves.groupBy("tree", F.expr(f"idx div {FAN_OUT}").alias("at")).agg(
        F.sort_array(F.collect_list(F.struct("idx", "doc_id", "leaf", "found"))).alias("leaves"), F.first("width").alias("n")).withColumnRenamed("at", "idx")

    def folded(leaf: Column) -> Column:
        above = _hash_of_hashes(_put("run", (leaf["idx"] % FAN_OUT).cast("int"), leaf["found"]))
        return F.when(F.col("n") == 1, leaf["found"]).otherwise(above)

    runs = runs.withColumn("run", _joined("leaves.leaf")).select(
        "tree", F.col("idx"), F.ceil(F.col("n") / FAN_OUT).alias("width"),
        F.when(F.col("n") == 1, F.col("run")).otherwise(_hash_of_hashes(F.col("run"))).alias("digest"), "run",
        F.transform("leaves", lambda leaf: F.struct(leaf["doc_id"].alias("doc_id"), folded(leaf).alias("folded"))).alias("leaves"))
    runs = _linked(runs, 1, trees).checkpoint()
    levels = _grow(runs, -(-(widest or 0) // FAN_OUT), 1, trees)
    if trees > 1:
        columns = ["tree", "digest", "width"]
        subroots = runs.select(columns)
        for level in levels:
            subroots = subroots.union(level.select(columns))
        subroots = subroots.where("width = 1").select(
            F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("idx"), F.lit(trees).cast("long").alias("width"), "digest")
        levels += _grow(subroots, trees, 0, trees)
    columns = ["node", "parent", "place", "digest", "width", "children"]
    nodes = runs.limit(0).withColumn("children", F.lit(b"")).select(columns)
    for level in levels:
        nodes = nodes.union(level.select(columns))

    hint = "/*+ BROADCAST(n) */" if nodes.count() <= BROADCAST_NODES else ""
    climbed = spark.sql(_CLIMB.replace("{hint}", hint), runs=runs, nodes=nodes)
    leaf = climbed.select("root", "subroot", "siblings", "run", F.posexplode("leaves").alias("at", "leaf"))
    return leaf.select(
        "leaf.doc_id", _text(F.substr("run", F.col("at") * _BYTES + 1, F.lit(_BYTES))).alias("leaf"), _text("subroot").alias("subroot"),
        _text("root").alias("root"), _text(_hash_of_hashes(F.concat(_put("run", F.col("at"), F.lit(b"")), "siblings"))).alias("proof_sha256"),
        _text("leaf.folded").alias("folded_root"), (F.col("leaf.folded") == F.col("root")).alias("verified"))
