"""Small texts that tests build: invented words, near copies and shared passages."""

import random


def prose(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    """Invented sentences; a few words are common, most are rare."""
    out = []
    for i in range(words):
        word = f"w{int(vocabulary * rng.random() ** 2)}"
        out.append(word.capitalize() if i % 9 == 0 else word + "." if i % 9 == 8 else word)
    return " ".join(out)


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)
