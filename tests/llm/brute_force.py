"""Brute-force reference implementations of the operators, for lists of ``(doc_id, text)``."""

import re
from collections import Counter, defaultdict

import xxhash

from tests.llm.corpora import sha256

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def grams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def nulls_first(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id or 0


def quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(grams(tokens, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(grams(tokens, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_lines(rows, min_length=40, min_documents=5) -> list[list[str]]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in lower(text).split("\n"):
            doc_ids_by_line[line.strip(WHITESPACE)].add(doc_id)

    def should_keep(doc_id, key):
        is_common = (
            len(key) >= min_length and len(doc_ids_by_line[key]) >= min_documents
        )
        return not is_common or doc_id == max(doc_ids_by_line[key], key=nulls_first)

    return [
        [
            line
            for line in (text or "").split("\n")
            if should_keep(i, lower(line).strip(WHITESPACE))
        ]
        for i, text in rows
    ]


def simhash(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = grams(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> dict[int, frozenset[int]]:
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            members += neighbors
        components |= dict.fromkeys(members, frozenset(members))
    return components


def component_ids(rows) -> list[int | None]:
    fingerprints = [simhash(text) for _, text in rows]
    components = connected_components(fingerprints)
    ids_by_component = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_component[components[fingerprint]] += [] if doc_id is None else [doc_id]
    return [
        min(ids_by_component[components[fingerprint]], default=None)
        for fingerprint in fingerprints
    ]


def find_overlaps(rows, items, window_words=10) -> list[tuple[int, set[int], set[int]]]:
    """Return the word count, matched word positions and matched benchmark item ids for each row."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in grams(
            tokenize(text), min(window_words, len(tokenize(text))) or 1
        ):
            item_ids_by_window[window].add(item_id)
    results = []
    for tokens in (tokenize(text) for _, text in rows):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(grams(tokens, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window] - {None}
        results.append((len(tokens), hit_positions, item_ids))
    return results


def removal_masks(rows, min_length=100) -> list[bytes]:
    """Return a mask per row, with a 1 for each byte in a ``min_length``-byte substring that also occurs earlier."""
    seen, masks = set(), {}
    for row in sorted(set(rows), key=lambda row: nulls_first(row[0])):
        data = (row[1] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        masks[row] = bytes(mask)
    return [masks[row] for row in rows]


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the prefix trie report by inserting one turn at a time and aggregating bottom-up."""
    members = [sorted(conversations)]
    children = [{}]
    sizes = [0]
    parents = [None]
    depths = [0]
    for conv_id in sorted(conversations):
        node = 0
        for role, text in conversations[conv_id]:
            if (role, text) not in children[node]:
                children[node][role, text] = len(members)
                columns = (members, children, sizes, parents, depths)
                for column, value in zip(
                    columns, ([], {}, len(text.encode()), node, depths[node] + 1)
                ):
                    column.append(value)
            node = children[node][role, text]
            members[node].append(conv_id)
    rows, leaf_counts, saved_bytes = [], {}, {}
    for node in reversed(range(len(members) if conversations else 0)):
        conv_ids, child_nodes = members[node], children[node].values()
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_bytes[node] = (len(conv_ids) - 1) * sizes[node] + sum(
            saved_bytes[child] for child in child_nodes
        )
        terminal_ids_digest = sha256(
            ",".join(
                str(member_id)
                for member_id in conv_ids
                if len(conversations[member_id]) == depths[node]
            )
        )
        parent_conv_id = members[parents[node]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                depths[node],
                parent_conv_id,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_bytes[node],
                terminal_ids_digest,
            )
        )
    return rows
