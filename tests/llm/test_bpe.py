import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timeledger.llm.bpe import decode_ids, encode_documents, load_vocabulary


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_text_equal_the_library(spark, library):
    rng = random.Random(1)
    texts = ["", "Hello, world! It's 12,5 °C", "ΣΑΣ İstanbul éa", "x<|endoftext|>y <|startoftext|>", "a" * 3000, "tab\x1cab​ 日本語 🎉🎉",
             "he" * 50_000] + ["".join(rng.choices("aehtinorsl '", k=rng.randint(1, 60))) for _ in range(300)]
    rows = [(k, t, "kept") for k, t in enumerate(texts)] + [(len(texts), None, None)]
    encoded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), load_vocabulary())
    found = encoded.withColumn("back", decode_ids(F.col("ids"), load_vocabulary())).orderBy("doc_id").collect()
    for row, text in zip(found, [*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)
