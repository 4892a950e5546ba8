"""Helpers for building small test corpora from synthetic words."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key row size score start end count digest blob rank position fingerprint component_id copies words "
    "lang_pred rejected place content payload vector node at hash label spans _0"
).split()


def generate_words(
    seed, count, syllables=("ka", "lo", "mi", "ru", "te", "sa", "no", "vé", "zu", "pi")
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count, **options):
    return " ".join(generate_words(seed, count, **options))


def make_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    extra_exprs = [f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"]]
    return (
        spark.createDataFrame(table, struct_type)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def make_documents_df(spark, texts):
    return make_df(spark, list(enumerate(texts)))


def stored(folder, name="documents"):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using label propagation until convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
