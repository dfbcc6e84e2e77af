"""Documents made up for the tests: odd texts, copies and shared lines."""

DOCUMENTS = "doc_id long, text string, source string, key string, row string"
WORDS = "and the river stone under old bridge falls quiet while seven birds watch from a wire above it".split()


def prose(seed, count):
    """Made-up words in a fixed order that differs by seed."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i * 17) % 97}" for i in range(count))


ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "word",
    "Straße ÉTÉ naïve 日本語 🎬 <|endoftext|> it's",
    "\n\nline\n\n",
    "x" * 30_000,
    "a b " * 9_000,
    prose(1, 80),
    prose(1, 80),
]


def documents(spark, texts=ODD_TEXTS, ids=None):
    """A table of texts, with columns whose names operators might use themselves."""
    ids = ids if ids is not None else range(len(texts))
    return spark.createDataFrame([(i, t, "s", "k", "r") for i, t in zip(ids, texts, strict=True)], DOCUMENTS)


def write_documents(spark, folder, texts=ODD_TEXTS, ids=None):
    """Write the table as ``documents`` in a folder of tables and return that folder."""
    documents(spark, texts, ids).write.parquet(f"{folder}/documents.parquet")
    return str(folder)
