"""Small test inputs for the training-data operators. All text defined here is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id="int64", text="string", lang="string", source="string", n_chars="int64")
)
LABELS_SCHEMA = pa.schema(dict(doc_id=pa.int64(), quality=pa.int32()))

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n\n", "a", "word", "word", " lead", "trail ", "two  spaces"),
    *("a \n b\tc\r\nd", "line\nline\n \nline\r", "it's 've 'LL x'd", "12345 6.7"),
    *("ΟΔΟΣ İstanbul ǅ ß", "e\u0301 \u0301x é", "漢字 かな😀 \U0010ffff", "▁ ▁a b▁ c"),
    *(
        "no\u00a0 break\u2003 wide\u3000 x\x85 y\x1c z",
        "nul\0 l \x7f",
        "\ufeffa \u180e b",
    ),
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|> <s> </s>",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, alphabet="etaoinshrdlu"):
    """Generate ``num_words`` random, space-separated words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def spaceless(seed, parts=6000):
    """Generate a long text of mixed scripts and punctuation with no whitespace."""
    fragments = [
        *"abZ7Σéあ字漢中😀\u0301",
        *',.;:/+"，。、!=',
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    return "".join(random.Random(seed).choices(fragments, k=parts))


def documents(spark, texts, ids=None, langs=None):
    rows = [
        {
            "doc_id": ids[n] if ids else n,
            "text": text,
            "lang": langs[n] if langs else None,
            "source": "test",
            "n_chars": text and len(text) or 0,
        }
        for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)).coalesce(
        2
    )


def labels(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LABELS_SCHEMA))


def read_sample_table(data_dir, table_name):
    """Read a sample table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def collect_sorted_by_doc_id(df):
    """Collect a DataFrame as a list of dicts, sorted by ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()
