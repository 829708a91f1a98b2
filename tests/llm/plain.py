"""Plain-Python statements of what the text operators return, to test them against."""

from __future__ import annotations

import random
import re


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))


def shingle_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    found = words(text)
    if not found:
        return set()
    size = min(size, len(found))
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def near_duplicate_groups(docs: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Per id: the number of shingles and the smallest id reachable."""
    sets = {key: shingle_set(text, size) for key, text in docs.items()}
    lowest = {key: key for key in docs}
    holders: dict[tuple, list[int]] = {}
    for key, members in sets.items():
        for member in members:
            holders.setdefault(member, []).append(key)
    links = {
        (a, b) for group in holders.values() for a in group for b in group
        if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= (lowest[a], lowest[b]) != (low, low)
            lowest[a] = lowest[b] = low
    return {key: (len(sets[key]), lowest[key]) for key in docs}


def passage_hits(docs: dict[int, str | None], items: dict[str, str | None], window: int) -> dict[int, tuple]:
    """Per id: words, words inside a passage of an item, and the items found."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    passages: dict[tuple, set] = {}
    for item, text in items.items():
        own = split(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            passages.setdefault(tuple(own[i : i + size]), set()).add(item)
    out = {}
    for key, text in docs.items():
        own, hit, found = split(text), set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(own) - size + 1):
                if names := passages.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out[key] = (len(own), len(hit), sorted(found))
    return out


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(words))


def varied(text: str, edits: int, rng: random.Random) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), edits):
        words[i] = "edited" + str(rng.randint(0, 999))
    return " ".join(words)
