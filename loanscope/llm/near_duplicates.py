"""Near-duplicates by a chosen-path similarity join.

Documents are sets of word shingles.  Documents with equal sets form a class,
and one of each class goes on.  Each tree branches documents by a few of their
minwise tokens, chosen by the path so far: similar documents share a path with
high probability, others soon part.  Nodes that have become small are compared
exhaustively on short sketches; larger ones branch further, and what is still
large at the last level is so alike that it counts as one group.  Independent
trees repeat this until the wanted recall is reached; a pair parts more often
on a longer way, so deeper levels have more trees.

A crowd of documents that resemble each other would fill nodes at every level
of every tree.  So before the trees, documents close to one member of
their crowd are linked to it and go on in its name.  They still take their own
paths, but a node holds the crowd once.  Whatever is similar to one of them is
at most a little further from that member, so a crowd is compared with as much
more tolerance, and no link is lost.

The trees only propose groups.  Within each group the full sets decide: every
pair is compared, except those already known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.components import components
from loanscope.llm.shingles import by_size, mixed, shingle_sets
from loanscope.llm.stored import stored
from loanscope.sources import read_table

#: Minwise tokens of a document, of two bytes each.
TOKENS = 128
#: Tokens whose lower byte goes into the sketch.
SKETCH = 64
#: Levels at which nodes are looked at, and their trees; each level branches a document into 1.25 children on average.
#: A pair at similarity 0.8 is still together in about 64 %, 48 % and 38 % of the trees.  With the tokens that all trees
#: share, it is missed once in some 30,000 cases at each level.
TREES = {3: 12, 6: 22, 9: 36}
#: Nodes up to this size are compared exhaustively.
SMALL_NODE = 256
#: Sketches agree within four standard deviations of the similarity.
SKETCH_SLACK = 0.2
#: Nodes above this size are looked through for crowds, in so many trees.
CROWD_NODE = 64
CROWD_TREES = 5
#: Agreement with a crowd's chosen member, in sketch and size, at which a document goes on in its name.  Copies of one text
#: that were each changed in their own places agree with each other far less than with the text.
CROWD_SIMILARITY = 0.5
#: Sets compared in one task; larger groups are dealt out.
GROUP_PART = 512
#: Documents that every part of a large group holds, so that the parts connect.
PIVOTS = 8


def _documents(df: DataFrame, words: int) -> DataFrame:
    """Size, digest and minwise tokens of every document's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64))
        for batch in by_size(batches, 1):
            sets = shingle_sets(batch.column(1), words)
            sizes = np.array([len(x) for x in sets])
            tokens = np.zeros((len(sets), TOKENS), np.uint16)
            if sizes.any():
                flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[sizes > 0]
                for i, salt in enumerate(salts):
                    tokens[sizes > 0, i] = np.minimum.reduceat((flat ^ salt) * np.uint64(0xD6E8FEB86659FD93), starts) >> np.uint64(24)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                 pa.array([x.tobytes() for x in tokens], pa.binary())], ["doc", "size", "digest", "tokens"])

    kind = df.schema["doc"].dataType.simpleString()
    return df.mapInArrow(describe, f"doc {kind}, size bigint, digest binary, tokens binary")


def _paths(tokens: np.ndarray, tree: int, down_to: int, above: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``tokens`` with their nodes at level ``down_to`` of a tree, and their nodes at level ``above``."""
    rows = np.arange(len(tokens))
    node = np.full(len(rows), mixed(np.array([tree + 1], np.uint64))[0])
    upper = node
    for level in range(down_to):
        if level == above:
            upper = node
        choice = mixed(node ^ np.uint64(0xA5A5A5A5))
        first = (choice % np.uint64(TOKENS)).astype(np.int64)
        second = (first + 1 + ((choice >> np.uint64(8)) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
        again = np.flatnonzero((choice >> np.uint64(40)) % np.uint64(4) == 0)  # the path alone decides
        rows, place = np.r_[rows, rows[again]], np.r_[first, second[again]]
        node, upper = np.r_[node, node[again]], np.r_[upper, upper[again]]
        node = mixed(node * np.uint64(3) + mixed(tokens[rows, place].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))))
    return rows, node, upper


def _branches(documents: DataFrame, level: int, trees: range, above: int = 0) -> DataFrame:
    """The nodes of some trees at a level: ``node``, ``upper``, ``doc``, ``size``, ``sketch``, ``crowd``.

    A document without a ``sketch`` has that of its own tokens; one with a sketch goes on in the name of a ``crowd``.
    """
    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, TOKENS)
            crowd = batch.column(3).is_valid()
            sketches = pc.coalesce(batch.column(3), pa.array([x.tobytes() for x in tokens[:, :SKETCH].astype(np.uint8)], pa.binary()))
            names = mixed(batch.column(0).dictionary_encode().indices.to_numpy().astype(np.uint64))
            for tree in trees:
                rows, node, upper = _paths(tokens, tree, level, above)
                once = np.unique(node ^ names[rows], return_index=True)[1]
                rows, node, upper = pa.array(rows[once]), node[once], upper[once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), pa.array(upper.view(np.int64)), batch.column(0).take(rows),
                     batch.column(1).take(rows), sketches.take(rows), crowd.take(rows)],
                    ["node", "upper", "doc", "size", "sketch", "crowd"])

    kind = documents.schema["doc"].dataType.simpleString()
    return documents.select("doc", "size", "tokens", "sketch").mapInArrow(
        branch, f"node bigint, upper bigint, doc {kind}, size bigint, sketch binary, crowd boolean")


def _connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected with each of ``n`` rows by the links ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut anew so that rows with equal first column stay together."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        group = batch.column(0).to_numpy()
        cut = int(np.argmax(group == group[-1]))
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None:
        yield rest


def _compared(nodes: DataFrame, least: float) -> DataFrame:
    """Compare all documents of each small node on their sketches, and link each to the first of its connected ones
    (columns ``a``, ``b``).  A document in a larger node is given back with that ``node`` and no ``b``.

    A crowd's documents differ from its sketch and size by what ``CROWD_SIMILARITY`` allows, so the bounds give way by
    as much for each crowd in a pair.
    """
    def links(node: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        size = batch.column(2).to_numpy()
        sketch = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, SKETCH)
        crowd = batch.column(4).to_numpy(zero_copy_only=False).astype(np.int64)
        pairs, step, rows = [(np.zeros(0, np.int64),) * 2], 1, np.arange(len(node))
        while len(rows := rows[rows + step < len(node)]) and len(rows := rows[node[rows] == node[rows + step]]):
            a, b = rows, rows + step
            ratio = least * CROWD_SIMILARITY ** (crowd[a] + crowd[b]) - 1e-9  # rounding must not lose a pair at the bound
            near = np.minimum(size[a], size[b]) >= ratio * np.maximum(size[a], size[b])
            a, b = a[near], b[near]
            near = (sketch[a] == sketch[b]).mean(1) >= least - SKETCH_SLACK - (1 - CROWD_SIMILARITY) * (crowd[a] + crowd[b])
            pairs.append((a[near], b[near]))
            step += 1
        label = _connected(len(node), *map(np.concatenate, zip(*pairs)))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return linked, label[linked]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, known_large = None, None  # the last node may go on in the next batch
        for batch in chain(batches, [None]):
            ended = batch is None
            if ended or rest is not None and rest.num_rows:
                batch = rest if ended else pa.concat_batches([rest, batch])
            if batch is None or not batch.num_rows:
                continue
            node, docs = batch.column(0).to_numpy(), batch.column(1)
            # Several documents of a crowd may have brought it here.
            again = (node[1:] == node[:-1]) & pc.equal(docs[1:], docs[:-1]).to_numpy(zero_copy_only=False)
            if again.any():
                batch = batch.filter(pa.array(np.r_[True, ~again]))
                node = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            lengths = np.diff(np.r_[starts, len(node)])
            large = np.repeat((lengths > SMALL_NODE) | (node[starts] == known_large), lengths)
            cut = len(node) if ended or large[-1] else int(starts[-1])
            known_large = node[-1] if large[-1] else None
            rest = batch.slice(cut)
            small = batch.slice(0, cut).filter(pa.array(~large[:cut]))
            a, b = links(node[:cut][~large[:cut]], small)
            crowd = pa.array(np.flatnonzero(large[:cut]))
            docs = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([small.column(1).take(pa.array(a)), docs.take(crowd)]),
                 pa.concat_arrays([small.column(1).take(pa.array(b)), pa.nulls(len(crowd), docs.type)]),
                 pa.concat_arrays([pa.nulls(len(a), pa.int64()), batch.column(0).take(crowd)])], ["a", "b", "node"])

    kind = nodes.schema["doc"].dataType.simpleString()
    return (nodes.select("node", "doc", "size", "sketch", "crowd").repartition("node").sortWithinPartitions("node", "doc")
            .mapInArrow(compare, f"a {kind}, b {kind}, node bigint"))


def _in_crowds(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The documents, those of crowds in the name of a chosen member, with its ``size`` and ``sketch``; and their links to it.

    Every crowd's chosen member keeps its own name, whatever other crowds it is in, so a link always leads to a name in use.
    """
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, chosen = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SKETCH) for i in (4, 3))
            size, other = batch.column(5).to_numpy(), batch.column(2).to_numpy()
            near = (own == chosen).mean(1) >= CROWD_SIMILARITY
            near &= np.minimum(size, other) >= CROWD_SIMILARITY * np.maximum(size, other)
            yield batch.select(["a", "b", "size", "sketch"]).filter(pa.array(near))

    kind = documents.schema["doc"].dataType.simpleString()
    documents = documents.withColumn("sketch", F.lit(None).cast("binary"))
    level = min(TREES)
    nodes = _branches(documents, level, range(TREES[level], TREES[level] + CROWD_TREES)).select("node", "doc", "size", "sketch")
    # Sketches move only for documents in large nodes; there is at most one such node for CROWD_NODE rows.
    large = stored(nodes.groupBy("node").agg(F.count("*").alias("n")).filter(F.col("n") > CROWD_NODE).select("node"), "crowds")
    if large.isEmpty():
        return documents, None
    members = nodes.join(large, "node")
    # One order of documents for all nodes, so that crowds in several trees choose the same member.
    chosen = stored(members.groupBy("node").agg(F.min(F.struct(F.xxhash64("doc"), "doc", "size", "sketch")).alias("one"))
                    .select("node", F.col("one.doc").alias("b"), F.col("one.size").alias("chosen_size"),
                            F.col("one.sketch").alias("chosen")), "chosen")
    near = (members.join(chosen, "node")
            .select(F.col("doc").alias("a"), "b", F.col("chosen_size").alias("size"), F.col("chosen").alias("sketch"),
                    F.col("sketch").alias("own"), F.col("size").alias("own_size"))
            .mapInArrow(close, f"a {kind}, b {kind}, size bigint, sketch binary"))
    # A chosen member is close to itself, and that comes first.
    named = stored(near.groupBy("a").agg(F.min(F.struct((F.col("a") != F.col("b")).alias("other"), "b", "size", "sketch")).alias("one"))
                   .select(F.col("a").alias("doc"), "one"), "named")
    own = documents.drop("sketch").join(named.hint("shuffle_hash"), "doc", "left").select(
        F.coalesce("one.b", "doc").alias("doc"), F.coalesce("one.size", "size").alias("size"), "tokens", F.col("one.sketch").alias("sketch"))
    return stored(own, "own"), named.filter("one.other").select(F.col("doc").alias("a"), F.col("one.b").alias("b"))


def _proposed(documents: DataFrame, least: float) -> DataFrame:
    """Links between documents that some tree finds likely to be similar."""
    documents, links = _in_crowds(documents)
    large, above = None, 0
    for level, trees in TREES.items():
        if large is None:
            nodes = _branches(documents, level, range(trees))
        else:  # only documents in nodes that were too large branch on: from there, and in new trees
            documents = documents.join(large.select("doc").distinct().hint("shuffle_hash"), "doc", "left_semi")
            nodes = (_branches(documents, level, range(TREES[above]), above).join(large, ["upper", "doc"], "left_semi")
                     .unionByName(_branches(documents, level, range(TREES[above], trees))))
        found = stored(_compared(nodes, least).distinct(), "likely")
        likely = found.filter("b is not null").select("a", "b")
        links = likely if links is None else links.union(likely)
        large = stored(found.filter("b is null").select(F.col("node").alias("upper"), F.col("a").alias("doc")), "large")
        above = level
        if large.isEmpty():
            return links
    first = large.groupBy("upper").agg(F.min("doc").alias("first"))
    return links.union(large.join(first, "upper").select("doc", "first"))


def _confirmed(df: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the full sets of each group's documents; links that connect all similar ones.

    ``groups`` has ``doc`` and ``group``; a document may be in several groups.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            own, inside = shingle_sets(batch.column(1), words), batch.column(2)
            rows = np.repeat(np.arange(len(own)), inside.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [inside.flatten(), batch.column(0).take(pa.array(rows)),
                 pa.array([x.tobytes() for x in own], pa.large_binary()).take(pa.array(rows)).cast(pa.binary())],
                ["group", "doc", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            group = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            links = []
            for start, stop in zip(starts, [*starts[1:], len(group)]):
                own = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(2)[start:stop]]
                links.extend((start + a, start + b) for a, b in _similar(own, percent))
            a, b = (pa.array(x, pa.int64()) for x in (zip(*links) if links else ((), ())))
            yield pa.RecordBatch.from_arrays([batch.column(1).take(a), batch.column(1).take(b)], ["a", "b"])

    kind = df.schema["doc"].dataType.simpleString()
    members = groups.groupBy("doc").agg(F.collect_set("group").alias("groups"))
    return (df.join(stored(members, "members").hint("shuffle_hash"), "doc").select("doc", "text", "groups")
            .mapInArrow(sets, f"group bigint, doc {kind}, shingles binary")
            .repartition("group").sortWithinPartitions("group", "doc").mapInArrow(compare, f"a {kind}, b {kind}"))


def _similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect every similar pair; pairs already connected are not compared."""
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    label, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        if not (label != label[i]).any():
            break
        inside = np.zeros(len(names), np.int64)
        inside[flat[starts[i]:starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(inside[flat], starts)
        near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (label != label[i])
        for j in np.flatnonzero(near):
            if label[j] != label[i]:
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links


def _dealt(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups dealt out in parts that share a few documents, and the groups that needed it."""
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / GROUP_PART).cast("int")
    dealt = groups.join(sizes, "root").withColumn("parts", parts)
    spread = F.xxhash64("doc")
    single = F.pmod(F.xxhash64("doc", F.lit("part")), F.col("parts")).cast("int")
    shared = (F.col("parts") > 1) & (F.pmod(spread, F.col("n")) < PIVOTS)
    dealt = dealt.select("doc", "root", "parts", F.explode(
        F.when(shared, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(single))).alias("part"))
    return dealt.select("doc", F.xxhash64("root", "part").alias("group")), sizes.filter(F.col("n") > GROUP_PART)


def near_duplicates(df: DataFrame, key: str, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component`` (the smallest key reachable by links).

    Two documents are linked when their sets of distinct ``words``-word
    shingles share at least ``percent`` % of their union.  A text with fewer
    words is one shingle; null and blank texts have none and stay alone.
    Repeated rows keep their rows and count as copies.
    """
    texts = df.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    documents = stored(_documents(texts, words), "documents")
    classes = stored(documents.filter("size > 0").groupBy("digest")
                     .agg(F.min(F.struct("doc", "size", "tokens")).alias("one")).select("digest", "one.*"), "classes")
    found = components(_proposed(classes, percent / 100))
    groups = stored(found.select(F.col("node").alias("doc"), "root")
                    .union(found.select("root", "root").distinct()), "groups")
    dealt, large = _dealt(groups)
    # All texts move once, here; comparisons then move only those of grouped documents.
    texts = stored(texts.join(groups.select("doc").hint("shuffle_hash"), "doc", "left_semi"), "grouped")
    links = stored(_confirmed(texts, dealt, words, percent), "confirmed")
    roots = components(links)
    # In a group that was dealt out, whoever is not in its largest part so far is compared with all of the group.
    if not large.isEmpty():
        inside = stored(groups.join(large.select("root"), "root", "left_semi")
                        .join(roots.select(F.col("node").alias("doc"), F.col("root").alias("found")), "doc", "left")
                        .select("root", "doc", F.coalesce("found", "doc").alias("found")), "inside")
        main = (inside.groupBy("root", "found").agg(F.count("*").alias("n"))
                .groupBy("root").agg(F.max(F.struct("n", "found"))["found"].alias("main")))
        others = inside.join(main, "root").filter("found != main").select("root", "doc")
        counts = others.groupBy("root").agg(F.ceil(F.count("*") / GROUP_PART).cast("int").alias("blocks"))
        sized = counts.join(large, "root").select("root", "blocks", F.ceil(F.col("n") / GROUP_PART).cast("int").alias("parts"))
        block = lambda: F.pmod(F.xxhash64("doc", F.lit("block")), F.col("blocks")).cast("int")
        part = lambda: F.pmod(F.xxhash64("doc", F.lit("part")), F.col("parts")).cast("int")
        each = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
        rest = (others.join(sized, "root").select("doc", "root", block().alias("block"), F.explode(each("parts")).alias("part"))
                .union(inside.select("root", "doc").join(sized, "root")
                       .select("doc", "root", F.explode(each("blocks")).alias("block"), part().alias("part"))))
        rest = stored(rest.select("doc", F.xxhash64("root", "block", "part").alias("group")).distinct(), "rest")
        if not rest.isEmpty():
            roots = components(links.union(stored(_confirmed(texts, rest, words, percent), "confirmed")))
    named = (classes.select("digest", "doc").join(roots.withColumnRenamed("node", "doc"), "doc", "left")
             .select("digest", F.coalesce("root", "doc").alias("component")))
    return (documents.select("doc", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles; the first of each group is kept."""
    found = near_duplicates(read_table(spark, folder, "documents"), "doc_id", words=2)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        (F.col("doc_id") == F.col("component")).alias("kept"))
