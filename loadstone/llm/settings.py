"""Production settings for corpus preparation."""

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# Each rule is (host, path, action).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

BOILERPLATE_MIN_SITES = 5

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2

STORED_END_ID = 0
PACKED_END_ID = 1
SEQUENCE_TOKENS = 2048

VECTOR_SCALE = 256
NEIGHBOURS = 5
QUERY_ID_STEP = 50
