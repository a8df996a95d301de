import os
import random

import pytest
from tokenizers import Tokenizer

from tickerlens.llm.bpe import TokenAutomaton, decode_column, encode_column

TEXTS = [
    "", "  a", "a  b", " \n x", "the there's we'll I'M", "aaaaaaaaaaaaa", "   ", "1234567 ½", "日本語 😀👍🏽",
    "x<|endoftext|>y", "if (x) {\n        return y;\n    }\n", "é   z", "naïve Überraschung",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_equals_reference_encoder(path):
    rng = random.Random(5)
    texts = TEXTS + ["".join(rng.choice("abetion ' srh\n\t1é日!=-_ ") for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    with open(path, encoding="utf-8") as file:
        model = TokenAutomaton(file.read())
    reference = Tokenizer.from_file(path)
    for text, expected in zip(texts, reference.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = model.encode(text)
        assert list(memoryview(ids).cast("I")) == expected.ids
        assert model.decode(ids) == text


def test_columns_round_trip_with_nulls(spark, path):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*TEXTS, None])], "id int, text string")
    ids = docs.select("id", "text", encode_column(spark, "text", path).alias("ids"))
    back = ids.select("text", decode_column(spark, "ids", path).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in back) and len(back) == len(TEXTS) + 1
    assert ids.limit(0).select(decode_column(spark, "ids", path)).count() == 0
