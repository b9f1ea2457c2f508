"""Production parameters for the training corpus, shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.mixing import SourceMix
from tillhouse.llm.quality import fit_quality_model

QUALITY_THRESHOLD = 0.5
SHARD_WEIGHTS = (1.0,) * 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return true for the third of ids whose labels are held out for evaluation, and false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> LinearChainCRF:
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def mix(documents: DataFrame) -> SourceMix:
    """Build the source mix with weights cycling through 5, 2 and 1, a 150% word budget and at most two epochs."""
    return SourceMix(documents, weights=(5, 2, 1), budget_share=1.5, epochs=2)


def create_url_rules_df(spark: SparkSession) -> DataFrame:
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )
