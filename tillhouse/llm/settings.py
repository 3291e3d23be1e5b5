"""Production settings for the operators, used both standalone and in the pipeline."""

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 0

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_WORDS = 35
MIN_COSINE = 0.98

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
