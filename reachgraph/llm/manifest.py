"""A Merkle manifest of a dataset, with a proof for every document.

Each document is a leaf, the digest of its fields. The leaves of a language stand
in order of doc_id, every eight neighbours have a common parent, and so on up to
one subroot; the subroots of all languages are joined to the root in the same way.
Whoever holds the root can check any single document with a few digests.

Leaves find their places without sorting the documents. The ids of each language
form a bitmap, kept as those 64-bit words that hold any, and a directory counts the
set bits before each word, in blocks of 65,536 so that no task has to pass over all
of them. A leaf's place is the count before its word plus the lower bits of the word.
Places then name the run and the slot of every node, and one grouping by run lifts
a whole level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachgraph.llm import corpus
from reachgraph.operators.ordering import with_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_BITS = 16  # of the words that one count in the directory covers
EMPTY_PROOF = "cast(array() as array<struct<before: string, after: string>>)"


def field(value: Column) -> Column:
    """A value with its length before it, so that no two rows of fields read the same."""
    text = value.cast("string")
    return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(**instead: Column) -> Column:
    """The digest of a document's fields; ``instead`` replaces columns by name."""
    return F.sha2(F.concat(*[field(instead.get(name, F.col(name))) for name in FIELDS]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which a leaf leads with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def with_counts_before(words: DataFrame, levels: int) -> DataFrame:
    """``words`` (tree, loose, at, held) with ``before``, the sum of ``held`` over all earlier ones of their tree."""
    if not levels:
        earlier = Window.partitionBy("tree").orderBy("loose", "at").rowsBetween(Window.unboundedPreceding, -1)
        return words.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    words = words.withColumn("block", F.shiftright("at", BLOCK_BITS))
    blocks = with_counts_before(words.groupBy("tree", "loose", F.col("block").alias("at")).agg(F.sum("held").alias("held")), levels - 1)
    earlier = Window.partitionBy("tree", "loose", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (words.withColumn("inside", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
            .join(blocks.select("tree", "loose", F.col("at").alias("block"), F.col("before").alias("base")), ["tree", "loose", "block"])
            .withColumn("before", F.col("base") + F.col("inside")).drop("block", "inside", "base"))


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, doc_id, leaf) with ``place``, from 0 within the tree, and the ``size`` of the tree."""
    repeated = (leaves.filter("doc_id is not null").groupBy("tree", "doc_id").agg(F.count("*").alias("n"))
                .filter("n > 1").select("tree", "doc_id", F.lit(True).alias("again")))
    loose = F.col("doc_id").isNull() | F.col("again").isNotNull()
    leaves = (leaves.join(repeated, ["tree", "doc_id"], "left").withColumn("loose", loose).drop("again")
              .withColumn("number", F.when(F.col("loose"), F.xxhash64("leaf")).otherwise(F.col("doc_id")))
              .withColumn("at", F.shiftright("number", 6)).withColumn("bit", F.expr("shiftleft(1L, cast(number & 63 as int))")))
    words = corpus.store(leaves.groupBy("tree", "loose", "at").agg(F.bit_or("bit").alias("bits"))
                         .withColumn("held", F.bit_count("bits").cast("long")), "id-bitmaps")
    low, high = words.agg(F.min("at"), F.max("at")).first()
    levels = next(k for k in range(5) if low is None or (high >> BLOCK_BITS * k) - (low >> BLOCK_BITS * k) < 1 << BLOCK_BITS)
    sizes = words.groupBy("tree").agg(F.sum("held").alias("size"))
    return (leaves.join(with_counts_before(words, levels), ["tree", "loose", "at"]).join(sizes, "tree")
            .withColumn("place", F.col("before") + F.expr("bit_count(bits & ~shiftleft(-1L, cast(number & 63 as int)))"))
            .drop("loose", "number", "at", "bit", "bits", "held", "before"))


def raised(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The top of each tree of ``nodes`` (tree, size, place, digest), and a proof for each run of eight nodes.

    Proofs are kept as the slots of all runs from the node to the top: ``way``.
    """
    left = nodes.agg(F.max("size")).first()[0] or 0
    tops, levels = nodes.filter("size = 1").select("tree", F.col("digest").alias("top")), []
    while left > 1:
        slots = F.array_sort(F.collect_set(F.struct("place", "digest")))["digest"]
        runs = corpus.store(nodes.filter("size > 1").groupBy("tree", "size", F.shiftright("place", 3).alias("run")).agg(slots.alias("slots"))
                            .withColumn("digest", F.sha2(F.array_join("slots", ""), 256)), "runs")
        levels.append(runs)
        nodes = runs.select("tree", F.ceil(F.col("size") / 8).alias("size"), F.col("run").alias("place"), "digest")
        tops = tops.unionByName(nodes.filter("size = 1").select("tree", F.col("digest").alias("top")))
        left = -(-left // 8)
    ways = nodes.sparkSession.createDataFrame([], "tree long, run long, way array<array<string>>")
    for runs in reversed(levels):
        higher = ways.select("tree", F.col("run").alias("parent"), F.col("way").alias("higher"))
        ways = (runs.withColumn("parent", F.shiftright("run", 3)).join(higher, ["tree", "parent"], "left")
                .select("tree", "run", F.expr("concat(array(slots), coalesce(higher, array()))").alias("way")))
    return tops.distinct(), ways


def with_proofs(nodes: DataFrame, ways: DataFrame, name: str) -> DataFrame:
    """``nodes`` with the siblings on the way up, those ``before`` and ``after`` the node of each level."""
    siblings = F.expr("""transform(way, (slots, k) -> named_struct(
        'before', array_join(slice(slots, 1, cast(shiftright(place, 3 * k) & 7 as int)), ''),
        'after', array_join(slice(slots, cast(shiftright(place, 3 * k) & 7 as int) + 2, 8), '')))""")
    return (nodes.withColumn("run", F.shiftright("place", 3)).join(ways, ["tree", "run"], "left")
            .withColumn(name, F.coalesce(siblings, F.expr(EMPTY_PROOF))).drop("run", "way"))


def prove(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of each row of ``docs``, and the columns in ``carry``.

    Needs the columns of ``FIELDS``; null values and empty texts have digests of
    their own. Languages stand in the order of their UTF-8 bytes, null first. Rows
    whose ``doc_id`` is null or repeated in their language follow the others in the
    order of a hash of their leaves; equal rows share one leaf. A ``proof`` lists
    the siblings from the leaf's run up to the root's, see ``folded``. An empty
    table gives an empty result.
    """
    languages = with_positions(docs.select("lang").distinct(), [F.col("lang").asc_nulls_first()], "tree", start=0)
    digests = docs.select("lang", F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("leaf"),
                          F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    numbered = corpus.store(digests.join(languages.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
                            .drop("lang", "_lang"), "leaves")
    leaves = corpus.store(placed(numbered), "placed-leaves")
    subroots, ways = raised(leaves.withColumnRenamed("leaf", "digest"))

    upper = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(languages.count()).cast("long").alias("size"),
                            F.col("tree").alias("place"), F.col("top").alias("digest"))
    root, upper_ways = raised(upper)
    upper = (with_proofs(upper, upper_ways, "upper").join(root.withColumnRenamed("top", "root"), "tree")
             .select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "root", "upper"))
    return (with_proofs(leaves, ways, "lower").join(upper, "tree")
            .select("doc_id", "leaf", "subroot", "root", F.concat("lower", "upper").alias("proof"), *[F.col("carried")[c].alias(c) for c in carry]))
