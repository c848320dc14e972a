"""Near duplicates: documents that share four fifths of their five-word runs.

1. Every text gets a DartMinHash signature of its distinct five-word runs. Each weighs the
   same however often the text repeats it, so signatures agree as often as step 3 finds the
   texts alike. Texts with the same words are copies and go on as one node.
2. Nodes that agree on a whole band of the signature meet in a bucket. Each is paired
   with the bucket's two leaders only, so a bucket of n nodes makes at most 2n pairs.
3. Pairs are kept if the similarity of the texts' distinct five-word runs is enough.
   Connected nodes form a class.
4. Texts of buckets whose other nodes are still in several classes are compared by their rarest runs. Two similar texts
   always share a run among the first fifth of each, if all runs are ordered from rare to frequent; a passage that many texts
   have in common comes last and brings none of them together. The text with the fewest rare runs is compared with
   the others that share a run first, which joins the copies of one original; then all that may still be similar
   and are not in one class yet. So no similar pair that shares a bucket is left in two classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored, unused
from blotter.llm.components import connected_components
from blotter.llm.dart_minhash import WordHashes, scramble, shingles, signature

SIMILARITY = 0.8
BANDS, ROWS = 30, 5


def signatures(rows: DataFrame) -> DataFrame:
    """For each of ``rows`` (row, doc_id, text): row, doc_id, node (a hash of its words), bands (a hash of each band)."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        hashes = WordHashes()
        for batch in batches:
            node, keys = np.empty(len(batch), np.uint64), np.empty((len(batch), BANDS), np.uint64)
            for i, text in enumerate(batch["text"]):
                runs = shingles(text, hashes)
                node[i] = xxhash.xxh3_64_intdigest(runs.tobytes())
                elements = np.unique(runs)
                darts = signature(elements, np.ones(len(elements)), BANDS * ROWS).reshape(BANDS, ROWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = scramble(key + darts[:, k])
                keys[i] = key
            yield batch[["row", "doc_id", "named"]].assign(node=node.view(np.int64), bands=list(keys.view(np.int64)))

    # Pandas would turn a column of ids with nulls into floats, which round large ids.
    whole = rows.select("row", F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text")
    signed = whole.mapInPandas(sign, "row long, doc_id long, named boolean, node long, bands array<bigint>")
    return signed.select("row", F.when(F.col("named"), F.col("doc_id")).alias("doc_id"), "node", "bands")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of nodes that share a bucket (band, key), each with a leader of the bucket."""
    # The leaders are the lowest and the highest node: hashes, so any node may lead in one bucket or another.
    leaders = (members.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
               .filter("low < high"))
    led = members.join(leaders, ["band", "key"])
    led = led.select("node", F.explode(F.array("low", "high")).alias("leader")).filter("node != leader")
    return led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _followers(members: DataFrame) -> DataFrame:
    """The members of each bucket that ``candidate_pairs`` did not compare with one another."""
    crowded = (members.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"))
               .filter("n > 3"))
    return members.join(crowded, ["band", "key"]).filter("node != low AND node != high").select("node", "band", "key")


def _placed(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``nodes`` with their component; a node without links is one of its own."""
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _mixed(members: DataFrame, *bucket: str) -> DataFrame:
    """The members of buckets that hold more than one component."""
    mixed = members.groupBy(*bucket).agg(F.min("component").alias("first"), F.max("component").alias("last")).filter("first < last")
    return members.join(mixed, [*bucket], "left_semi")


def run_sets(texts: DataFrame) -> DataFrame:
    """The distinct five-word runs of each of ``texts`` (node, text), hashed: node, runs."""
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "runs": [
                np.unique((shingles(t, hashes) >> np.uint64(32)).astype(np.uint32)).view(np.int32) for t in batch["text"]]})

    return texts.select("node", "text").mapInPandas(runs, "node long, runs array<int>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough, with their similarity; ``sets`` has node and runs."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("runs").alias("runs_b")), "b"))
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return both.select("a", "b", (shared / (F.size("runs_a") + F.size("runs_b") - shared)).alias("similarity")).filter(
        F.col("similarity") >= least)


def rare_runs(sets: DataFrame) -> DataFrame:
    """The rarest runs of each set, as many as it takes for two similar sets to have one in common.

    Columns: node, size (runs of the set), run, left (runs of the set from this one on that other sets have too). Runs of a
    single set come first in the order, but only count: a set with too many of them is like no other and has no row.
    """
    each = sets.select("node", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    common = each.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1")
    ordered = each.join(common, "run").groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("common"))
    # A similar set lacks at most a fifth of the runs. The small addend makes up for rounding.
    spare = F.floor(F.col("size") * (1 - SIMILARITY) + 0.001).cast("int") - F.col("size") + F.size("common")
    first = ordered.withColumn("spare", spare).filter("spare >= 0").select(
        "node", "size", F.size("common").alias("n_common"), F.posexplode(F.slice("common", F.lit(1), F.col("spare") + 1)).alias("at", "rare"))
    return first.select("node", "size", F.col("rare.run").alias("run"), (F.col("n_common") - F.col("at")).alias("left"))


def _possible_pairs(members: DataFrame, central: bool) -> DataFrame:
    """Distinct pairs (a < b) of different components that share a rare run and may be similar.

    ``members`` has the columns of ``rare_runs`` and component. With ``central``, only pairs with the text of each run that has the
    fewest rarer ones.
    """
    other = members
    if central:
        lead = F.max(F.struct((F.col("left") / F.col("size")).alias("share"), "node", "size", "left", "component")).alias("lead")
        other = members.groupBy("run").agg(lead).select("run", "lead.*")
    other = other.select("run", *(F.col(c).alias(f"other_{c}") for c in ("node", "size", "left", "component")))
    # Similar sets share at least this many runs, all of them from the first common one on.
    needed = (F.col("size") + F.col("other_size")) * (SIMILARITY / (1 + SIMILARITY)) - 0.001
    met = members.join(other, "run").filter((F.col("component") != F.col("other_component")) & (F.least("left", "other_left") >= needed))
    if not central:
        met = met.filter("node < other_node")
    return met.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def linked_nodes(first: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (a, b, similarity) that connect similar nodes, and the component of every linked node.

    ``first`` has node and bands, ``texts`` node and text, a row for each node. Nodes that are already connected are not compared again.
    """
    members = first.select("node", F.posexplode("bands").alias("band", "key"))
    pairs = stored(candidate_pairs(members), "near-candidates")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = stored(similar_pairs(pairs, run_sets(texts.join(paired, "node", "left_semi"))), "near-links")
    components = connected_components(links)
    apart = _mixed(_placed(_followers(members), components), "band", "key").select("node").distinct()
    sets = stored(run_sets(texts.join(apart, "node", "left_semi")), "near-runs")
    rare = stored(rare_runs(sets), "near-rare-runs")
    for central in (True, False):
        rare = stored(_mixed(_placed(rare.drop("component"), components), "run"), "near-rare-runs")
        found = stored(similar_pairs(stored(_possible_pairs(rare, central), "near-candidates"), sets), "near-links")
        if not found.isEmpty():
            links = links.union(found)
            components = connected_components(links)
    return links, components


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a number for each row, stored so that the numbers stay: ids may be null or repeated."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "near-rows")


def _classed(rows: DataFrame) -> DataFrame:
    """``rows`` (row, doc_id, text) with their classes: row, doc_id, component, class_id, class_size, links."""
    signed = stored(signatures(rows), "near-signatures")
    nodes = signed.groupBy("node").agg(F.min("row").alias("row"))
    first = signed.join(nodes.select("row"), "row", "left_semi").select("node", "bands")
    texts = rows.select("row", "text").join(nodes, "row").select("node", "text")
    links, joined = linked_nodes(first, texts)
    found = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    copies = signed.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    classed = (copies.join(joined, "node", "left").join(found, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    classes = classed.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("copies").alias("class_size"))
    by_node = classed.join(classes, "component").select(
        "node", "component", "class_id", "class_size", F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("row", "doc_id", "node").join(by_node, "node").drop("node")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every document: doc_id, class_id (its smallest doc_id), class_size, links.

    ``links`` counts the different texts that the document's text was found similar to
    (copies of one text count once). Texts are compared by words, so white space makes no
    difference; texts without words, null included, are copies of one another. Every input
    row gives one output row, also if its doc_id is null or repeated; a class without any
    doc_id has a null class_id.
    """
    rows = _numbered(docs.select(F.col("doc_id").cast("long"), "text"), "row")
    return _classed(rows).select("doc_id", "class_id", "class_size", "links")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class, with its columns as they are: the first by doc_id, null ids last."""
    row = unused(docs.columns, "row")
    numbered = _numbered(docs, row)
    classed = _classed(numbered.select(F.col(row).alias("row"), F.col("doc_id").cast("long"), "text"))
    several = stored(classed.filter("class_size > 1").select("row", "doc_id", "component", "class_id"), "near-classes")
    first = several.filter("doc_id <=> class_id").groupBy("component").agg(F.min("row").alias("row"))
    repeated = several.join(first.select("row"), "row", "left_anti").select(F.col("row").alias(row))
    return numbered.join(repeated, row, "left_anti").select(*docs.columns)
