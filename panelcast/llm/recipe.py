"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame

from panelcast.llm.mixing import plan_mix
from panelcast.llm.packing import pack_sequences, training_costs
from panelcast.llm.text import word_count
from panelcast.llm.tokenizing import token_count, tokenizer_path
from panelcast.llm.url_templates import Rule

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2

MIN_LANGUAGE_SIMILARITY = 0.5
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan how many copies of each document to include in the mix, budgeting by word count."""
    return plan_mix(docs, word_count("text"), SOURCE_WEIGHTS, BUDGET_SHARE, MAX_REPEATS)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack all document tokens into sequences, reserving an EOS token after each document."""
    length = token_count("text", tokenizer_path(TOKENIZER_FILE)) + 1
    return pack_sequences(docs, length, training_costs(SEQUENCE_LENGTHS))
