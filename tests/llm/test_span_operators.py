"""Near passages and personal data against plain Python, where they are hard to place."""

import random
import re
import time
from collections import Counter

from embertide.llm import decontaminate, pii


def test_near_passages_belong_to_their_own_document(spark):
    rng = random.Random(2)
    texts = ["alpha beta gamma delta epsilon", "two one three and more", "zero one two three", "one two three"]
    texts += [" ".join(rng.choices(["one", "two", "three", "x", "y"], k=rng.randint(1, 8))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = {"a": "one two three", "b": "two x one", "c": "gamma delta"}
    counts = Counter(word for text in texts for word in text.split())

    def near(text, phrase):
        """Whether all words of the phrase stand within two places of where its rarest word puts them."""
        words, phrase = text.split(), phrase.split()
        rarest = min(range(len(phrase)), key=lambda i: counts[phrase[i]])
        found = lambda i, at: any(words[j] == phrase[i] for j in range(max(0, at - 2), min(len(words), at + 3)))
        return any(
            word == phrase[rarest] and all(found(i, at - rarest + i) for i in range(len(phrase)) if i != rarest)
            for at, word in enumerate(words)
        )

    queries = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r.doc_id: set(r.near_items) for r in decontaminate.match_items(docs, queries).collect()}
    assert got == {i: {name for name, phrase in items.items() if near(text, phrase)} for i, text in enumerate(texts)}
    assert "a" in got[1] and not got[0] - {"c"}


def addresses(spark, count):
    """A made-up server log, the places of its addresses, and the seconds it took to find them."""
    text = " ".join(f"host 10.{i % 256}.{i // 256}.7 é" for i in range(count))
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.perf_counter()
    found = pii.find_personal_data(frame).first().found
    seconds = time.perf_counter() - start
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text)]
    return seconds


def test_time_grows_with_the_matches_of_a_text(spark):
    addresses(spark, 100)
    assert addresses(spark, 32_000) < 4 * addresses(spark, 16_000)


def test_many_account_numbers_in_one_text(spark):
    # Published example numbers, not those of real accounts.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"]
    text = "; ".join(numbers[i % 2] for i in range(300))
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().found
    got = [text[s.start : s.end] for s in found if s.kind == "iban"]
    assert got == [numbers[i % 2] for i in range(300)]
