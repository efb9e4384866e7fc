"""The property graph at rest: one Parquet table per label, upserted by element id.

Each load batch overwrites its own folder ``<root>/<label>/run=<run>/batch=<batch>/part=<feed>``, so a
retried batch rewrites exactly the rows it wrote before, and a replay under a new run adds rows
that resolve to the same elements. Readers resolve the stored rows into one element per id:

* vertices: each property takes the value with the greatest ``<property>__seq`` (the order of
  the message it came from), so a later record lacking a property never erases it;
* edges: one per (src, dst); properties come from the row with the greatest ``seq``.

Resolution is a grouped aggregate with a map-side partial step. Compaction is the same
resolution written to a new root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from docgraph.schema import GRAPH_LABELS
from docgraph.session import path_exists

REJECTS_TABLE = "_rejects"
REJECTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])

SEQ_TYPE = T.StructType([T.StructField("offset", T.LongType()),
                         T.StructField("partition", T.IntegerType())])


def seq_name(prop: str) -> str:
    return f"{prop}__seq"


def vertex_table_schema(label: str) -> T.StructType:
    fields = [T.StructField("id", T.StringType()), T.StructField("key", T.StringType())]
    for prop, dtype in GRAPH_LABELS[label].properties.items():
        fields += [T.StructField(prop, dtype), T.StructField(seq_name(prop), SEQ_TYPE)]
    if label == "Item":
        fields.append(T.StructField("described", T.BooleanType()))
    return T.StructType(fields)


def edge_table_schema(label: str) -> T.StructType:
    fields = [T.StructField("src", T.StringType()), T.StructField("dst", T.StringType()),
              T.StructField("label", T.StringType())]
    fields += [T.StructField(p, t) for p, t in GRAPH_LABELS[label].properties.items()]
    fields.append(T.StructField("seq", SEQ_TYPE))
    return T.StructType(fields)


def table_schema(label: str) -> T.StructType:
    kind = GRAPH_LABELS[label].kind
    return vertex_table_schema(label) if kind == "vertex" else edge_table_schema(label)


def conform(label: str, rows: DataFrame) -> DataFrame:
    """Rows shaped exactly as the label's table: declared columns in order, missing ones null.

    Undeclared labels and columns, and columns of another type than declared, are refused.
    """
    if label not in GRAPH_LABELS:
        raise ValueError(f"undeclared label {label!r}")
    declared = {f.name: f.dataType.simpleString() for f in table_schema(label).fields}
    for name, kind in rows.dtypes:
        if name not in declared:
            raise ValueError(f"{label} declares no property {name!r}")
        if kind not in (declared[name], "void"):
            raise ValueError(f"{label}.{name} is declared as {declared[name]}, not {kind}")
    return rows.select(*[(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                         for name, kind in declared.items()])


def with_declared_ends(label: str, rows: DataFrame) -> DataFrame:
    """The same rows; the job that reads them fails at an element whose ids name other labels than
    its own, or than the endpoints declared for it."""
    spec = GRAPH_LABELS[label]
    ends = dict(zip(("src", "dst"), spec.connection)) if spec.kind == "edge" else {"id": label}
    for column, end in ends.items():
        refused = F.raise_error(F.concat(F.lit(f"{label}.{column} must be a vertex of {end}, not "),
                                         F.coalesce(F.col(column), F.lit("null"))))
        rows = rows.withColumn(column, F.when(F.col(column).startswith(f"{end}:"), F.col(column)).otherwise(refused))
    return rows


# -- batch rows ------------------------------------------------------------------------------------

def vertex_rows(records: DataFrame, label: str, key: Column, properties: dict[str, Column],
                seq: str = "seq", extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per vertex of a batch: each property's newest non-null value and its seq."""
    aggs = []
    for prop, expr in properties.items():
        order = F.when(expr.isNotNull(), F.col(seq))
        aggs += [F.max_by(expr, order).alias(prop), F.max(order).alias(seq_name(prop))]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    grouped = records.groupBy(key.alias("key")).agg(*aggs) if aggs else \
        records.select(key.alias("key")).distinct()
    out = grouped.where(F.col("key").isNotNull()).withColumn("id", F.concat(F.lit(label + ":"), "key"))
    return conform(label, out)


def edge_rows(records: DataFrame, label: str, src: Column, dst: Column,
              properties: dict[str, Column] | None = None, seq: str = "seq",
              seen: Observation | None = None) -> DataFrame:
    """One row per (src, dst) of a batch; properties from the newest record of the pair.

    The job that reads the rows tells ``seen`` how many pairs were ``listed``, repeats included.
    """
    props = properties or {}
    seq_col = [F.col(seq).alias("seq")] if props else []
    shaped = records.select(src.alias("src"), dst.alias("dst"), *seq_col,
                            *[e.alias(p) for p, e in props.items()])
    shaped = shaped.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    newest = [F.max_by(F.struct(*props), "seq").alias("_p"), F.max("seq").alias("seq")] if props else []
    out = shaped.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("listed"), *newest)
    if seen is not None:
        out = out.observe(seen, F.coalesce(F.sum("listed"), F.lit(0)).alias("listed"))
    out = out.select("src", "dst", *(["_p.*", "seq"] if props else []))
    return conform(label, out.withColumn("label", F.lit(label)))


# -- the store -----------------------------------------------------------------------------------

class GraphStore:
    """A named graph kept under ``root`` as one Parquet table per label."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: Folders that this object wrote, the only ones whose files it may remove.
        self._written: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, root: str, labels) -> "GraphStore":
        """A new, empty graph: one typed, empty table per label.

        An existing graph is never reset in place; a fresh graph gets a fresh root, and its name
        moves there (:class:`GraphCatalog`).
        """
        if path_exists(spark, root):
            raise FileExistsError(f"a graph already exists at {root}")
        store = cls(spark, root)
        for label in labels:
            store.write_batch(label, spark.createDataFrame([], table_schema(label)), "created", 0)
        return store

    def table_path(self, label: str) -> str:
        return f"{self.root}/{label}"

    def batch_path(self, table: str, run: str, batch: int, part: str) -> str:
        return f"{self.root}/{table}/run={run}/batch={batch}/part={part}"

    def write_batch(self, table: str, rows: DataFrame, run: str, batch: int,
                    part: str = "all") -> None:
        """Overwrite this batch's folder of ``table``: a retry leaves the table unchanged.

        ``part`` separates writes of one table by different phases of the same batch. A table is a
        declared label, whose rows must keep its declaration, or starts with an underscore.
        """
        if not table.startswith("_"):
            rows = with_declared_ends(table, conform(table, rows))
        folder = self.batch_path(table, run, batch, part)
        rows.write.mode("overwrite").parquet(folder)
        self._written.add(folder)

    def remove_rows(self, removed: dict[str, Column]) -> None:
        """Remove the rows that a condition holds for, by table, from the stored files.

        Only files with such rows are rewritten, in their own batch. If the process ends halfway,
        some rows are stored twice, which changes no element, and the next call ends the work.
        Files that this object didn't write are never removed: if there are any among them, nothing
        is done and an error names them. Compact such a graph into a new root first and remove the rows
        there.
        """
        affected = {}
        for table, condition in removed.items():
            schema = REJECTS_SCHEMA if table == REJECTS_TABLE else table_schema(table)
            rows = self.read_side_table(table, schema)
            if path_exists(self.spark, self.table_path(table)):
                files = rows.where(condition).select("_metadata.file_path").distinct()
                affected[table] = schema, [r["file_path"] for r in files.collect()]
        paths = [self._path(file) for _, files in affected.values() for file in files]
        own = {self._path(folder).toUri().getPath() for folder in self._written}
        foreign = [str(p) for p in paths if p.getParent().toUri().getPath() not in own]
        if foreign:
            raise PermissionError(f"files written by others hold rows to remove: {', '.join(sorted(foreign)[:10])}")
        for table, (schema, files) in affected.items():
            if files:
                old = self.spark.read.schema(self._with_batch(schema)).option("basePath", self.table_path(table)).parquet(*files)
                kept = old.where(~F.coalesce(removed[table], F.lit(False)))
                kept.write.partitionBy("run", "batch", "part").mode("append").parquet(self.table_path(table))
        for path in paths:
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    @staticmethod
    def _with_batch(schema: T.StructType) -> T.StructType:
        return T.StructType(schema.fields + [T.StructField("run", T.StringType()), T.StructField("batch", T.LongType()),
                                             T.StructField("part", T.StringType())])

    def _read(self, folder: str, schema: T.StructType) -> DataFrame:
        full = self._with_batch(schema)
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(folder)

    def stored(self, label: str) -> DataFrame:
        """Every stored row of a label, with its run, batch and part."""
        return self._read(self.table_path(label), table_schema(label))

    def read_side_table(self, table: str, schema: T.StructType) -> DataFrame:
        return self._read(f"{self.root}/{table}", schema)

    def vertices(self, label: str) -> DataFrame:
        """Resolved vertices: id, key, properties (and ``described`` for Items)."""
        props = list(GRAPH_LABELS[label].properties)
        aggs = [F.max_by(p, seq_name(p)).alias(p) for p in props]
        if label == "Item":
            aggs.append(F.max("described").alias("described"))
        return self.stored(label).groupBy("id").agg(F.min("key").alias("key"), *aggs)

    def edges(self, label: str) -> DataFrame:
        """Resolved edges: src, dst, label and properties of the newest row of each pair."""
        props = list(GRAPH_LABELS[label].properties)
        rows = self.stored(label)
        if not props:
            return rows.select("src", "dst", "label").distinct()
        return (rows.groupBy("src", "dst")
                .agg(F.max_by(F.struct(*props), "seq").alias("_p"))
                .select("src", "dst", F.lit(label).alias("label"), "_p.*"))

    def elements(self, label: str) -> DataFrame:
        kind = GRAPH_LABELS[label].kind
        return self.vertices(label) if kind == "vertex" else self.edges(label)

    def element_counts(self, labels) -> DataFrame:
        """(label, elements) for each label, 0 for a label with no rows."""
        frames = []
        for label in labels:
            kind = GRAPH_LABELS[label].kind
            ids = (self.stored(label).select("id").distinct() if kind == "vertex"
                   else self.stored(label).select("src", "dst").distinct())
            frames.append(ids.agg(F.count(F.lit(1)).alias("elements"))
                          .select(F.lit(label).alias("label"), "elements"))
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def vertex_ids(self, labels) -> DataFrame:
        frames = [self.stored(label).select("id") for label in labels]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out.distinct()

    def compact(self, target_root: str, labels) -> "GraphStore":
        """Write the resolved graph to a new root as a single run; returns the new store."""
        target = GraphStore(self.spark, target_root)
        for label in labels:
            kind = GRAPH_LABELS[label].kind
            if kind == "vertex":
                resolved = self.stored(label).groupBy("id").agg(
                    F.min("key").alias("key"),
                    *[agg for p in GRAPH_LABELS[label].properties for agg in
                      (F.max_by(p, seq_name(p)).alias(p), F.max(seq_name(p)).alias(seq_name(p)))],
                    *([F.max("described").alias("described")] if label == "Item" else []))
            else:
                props = list(GRAPH_LABELS[label].properties)
                resolved = (self.stored(label).groupBy("src", "dst").agg(
                    *([F.max_by(F.struct(*props), "seq").alias("_p")] if props else []),
                    F.max("seq").alias("seq"), F.first("label").alias("label"))
                    .select("src", "dst", "label", *(["_p.*"] if props else []), "seq"))
            target.write_batch(label, conform(label, resolved), "compacted", 0, "all")
        return target

    def filled_properties(self, labels) -> DataFrame:
        """(label, property, type, elements, filled): for every declared property of each label, how
        many elements there are and how many have a value."""
        out = None
        for label in labels:
            spec = GRAPH_LABELS[label]
            types = {name: "string" for name in (("id",) if spec.kind == "vertex" else ("src", "dst"))}
            types |= {name: kind.simpleString() for name, kind in spec.properties.items()}
            counts = self.elements(label).agg(F.count(F.lit(1)).alias("elements"), F.array(*[
                F.struct(F.lit(name).alias("property"), F.lit(kind.upper()).alias("type"), F.count(name).alias("filled"))
                for name, kind in types.items()]).alias("properties"))
            rows = counts.select(F.lit(label).alias("label"), "elements", F.inline("properties")).select(
                "label", "property", "type", "elements", "filled")
            out = rows if out is None else out.unionByName(rows)
        return out


class GraphCatalog:
    """Names of graphs. Each version of a named graph has a root of its own.

    A name's history is a folder with one numbered entry for every change; the last one tells the
    current root, or that the graph is dropped. Entries are only added, so readers see one version
    or the next, never a mixture. Dropped versions' files are their owner's to delete.
    """

    SCHEMA = "number long, root string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _last(self, name: str) -> tuple[int, str | None]:
        history = f"{self.root}/{name}"
        if not path_exists(self.spark, history):
            return 0, None
        entries = self.spark.read.schema(self.SCHEMA).parquet(f"{history}/*")
        last = entries.agg(F.max(F.struct("number", "root")).alias("e")).first()["e"]
        return (last["number"], last["root"]) if last else (0, None)

    def _add(self, name: str, root: str | None) -> None:
        number = self._last(name)[0] + 1
        # Of two changes at once, the second finds its number taken and fails.
        self.spark.createDataFrame([(number, root)], self.SCHEMA).coalesce(1).write.parquet(
            f"{self.root}/{name}/{number:012}")

    def graph(self, name: str) -> GraphStore | None:
        """The current version of a graph; None if there is none or it was dropped."""
        root = self._last(name)[1]
        return GraphStore(self.spark, root) if root else None

    def drop(self, name: str) -> None:
        if self.graph(name):
            self._add(name, None)

    def publish(self, name: str, store: GraphStore) -> None:
        """Make the store the current version of the named graph."""
        self._add(name, store.root)
