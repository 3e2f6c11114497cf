"""Small test corpora and helpers. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = """
    anchor block count digest doc_key group id_range known lane line lines matches places rank
    removed_lines run score shingles spans start text_hash verdict words
""".split()


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def random_words(rng: random.Random, n: int, alphabet: str = "abcdefghé") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n)]


def edited(rng: random.Random, original: list[str], n_edits: int) -> list[str]:
    """Copy ``original`` with up to ``n_edits`` word substitutions, deletions or insertions."""
    result = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return result


def make_edge_case_rows(seed: int = 0) -> Rows:
    """Generate nulls, blanks, duplicate rows, ids and texts, extreme ids and one very long text."""
    rng = random.Random(seed)
    duplicate_text = " ".join(random_words(rng, 60))
    return [
        (-(2**63), " ".join(random_words(rng, 50))),
        (-7, None),
        (-6, None),
        (-5, ""),
        (-4, " \n\t "),
        (-3, duplicate_text),
        (-3, duplicate_text),
        (-2, duplicate_text),
        (-1, "an id with two texts"),
        (-1, "the greater of two texts"),
        (None, "a text without an id"),
        (2**63 - 2, " ".join(random_words(rng, 120_000))),
        (2**63 - 1, "🙂 汉字 " * 3),
    ]


def texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def edit_distance(pattern, text, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
