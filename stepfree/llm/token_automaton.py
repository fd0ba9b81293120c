"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

The construction follows "Constructing a BPE Tokenization DFA" (Berglund, Martens and van der Merwe, 2024). It starts
with one state that accepts any sequence of base symbols. Each merge of ``u`` and ``v`` then makes two changes:

1. Wherever an arc ``u`` is followed by an arc ``v``, a new arc ``uv`` spans both.
2. The ``u`` arcs are redirected to a copy of their target state that excludes the arc ``v``.

All arcs for a token lead to the same state, so the transition table needs only a target per token and the excluded
arcs per state. A state that excludes ``v`` also excludes the tokens that later merges build by extending ``v``.
Labels are numbered so that these form a contiguous range, which lets each state be stored as a short list of ranges
instead of a vocabulary-sized row.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence

# Sentinel for the end-of-word suffix in token text. Byte-level words never contain a space.
WORD_END = " "


class TokenAutomaton:
    """Tokenization DFA built from a byte-level vocabulary and its merges, given in priority order."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ) -> None:
        self.word_end = WORD_END if word_suffix else ""
        children = defaultdict(list)
        for left, right in merges:
            children[left].append(left + right)
        base_tokens = sorted(
            vocabulary.keys() - {left + right for left, right in merges}
        )
        labels, label_ends = _number_labels(base_tokens, children)

        # Each state is stored as the sorted boundaries of its excluded label ranges.
        targets = dict.fromkeys(base_tokens, array("I"))
        known_tokens = set(base_tokens)
        merge_counts = defaultdict(int)
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token from earlier ones"
                )
            known_tokens.add(left + right)
            if (
                left in targets
                and right in targets
                and _has_arc(targets[left], labels[right])
            ):
                targets[left + right] = targets[right]
                next_child = children[right][
                    merge_counts[right] : merge_counts[right] + 1
                ]
                end = label_ends[next_child[0]] if next_child else labels[right] + 1
                targets[left] = _exclude_label_range(targets[left], labels[right], end)
            merge_counts[left] += 1

        token_text = {
            t: (
                t.removesuffix(word_suffix) + self.word_end
                if t.endswith(word_suffix)
                else t
            )
            for t in base_tokens
        }
        for left, right in merges:
            token_text[left + right] = token_text[left] + token_text[right]
        self.longest = max(map(len, token_text.values()))

        # Trie of arcs indexed by token text. A terminal node stores its arc under the key None.
        self.arcs = {}
        for token, state in targets.items():
            node = self.arcs
            for symbol in token_text[token]:
                node = node.setdefault(symbol, {})
            node[None] = labels[token], state, vocabulary[token]

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches ``word``, which must not be empty.

        Tries the longest match first and backtracks on failure. Only one path leads to any position in the word,
        so no position is visited twice and the running time is linear in the word's length.
        """
        word += self.word_end
        token_ids = []
        candidates = []
        position = 0
        state = ()
        while position < len(word):
            node, depth = self.arcs, len(token_ids)
            for symbol in word[position : position + self.longest]:
                if not (node := node.get(symbol)):
                    break
                position += 1
                if None in node:
                    candidates.append((state, node[None], position, depth))
            while candidates:
                source, (label, state, token_id), position, depth = candidates.pop()
                if _has_arc(source, label):
                    token_ids[depth:] = (token_id,)
                    break
            else:
                raise ValueError(f"The vocabulary lacks a symbol of {word!r}")
        return token_ids


def _number_labels(
    base_tokens: Sequence[str], children: Mapping[str, list[str]]
) -> tuple[dict[str, int], dict[str, int]]:
    """Label tokens in preorder, latest merge first, and record the exclusive end of each subtree's label range."""
    labels = {}
    label_ends = {}
    stack = list(base_tokens)
    while stack:
        token = stack.pop()
        if token in labels:
            label_ends[token] = len(labels)
        else:
            labels[token] = len(labels)
            stack += [token, *children.get(token, ())]
    return labels, label_ends


def _has_arc(state: Sequence[int], label: int) -> bool:
    return bisect_right(state, label) % 2 == 0


def _exclude_label_range(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` that also excludes the labels in ``[start, end)``."""
    low = bisect_left(state, start)
    high = bisect_right(state, end)
    return (
        state[:low]
        + array("I", [start] * (low % 2 == 0) + [end] * (high % 2 == 0))
        + state[high:]
    )
