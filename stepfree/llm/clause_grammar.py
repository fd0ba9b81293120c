"""A weighted finite-state grammar for scoring abusive clauses.

Five small weighted transducers each rewrite a stream of word classes. They are composed into one deterministic
transition table whose arc weights are the products of the individual weights. A clause's score is the sum of its
match weights: "you are an idiot" 2, "what an idiot" 1, "she said you are an idiot" 0.3, "you are not an idiot" 0.1.
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence

# At the end of a lexicon entry, matches one or more additional letters.
SUFFIX_WILDCARD = "+"

# Lowercase words by word class. Unlisted words belong to the class "other".
ENGLISH = {
    "insult": """
        asshole assholes bastard bastards bitch bitches clown clowns cretin cretins degenerate dimwit disgusting
        dumb dumbass fool fools halfwit idiot idiotic idiots imbecile imbeciles jerk jerks loser losers lowlife
        moron moronic morons pathetic scum scumbag scumbags stupid trash vermin worthless
    """,
    "intensifier": "absolute bloody complete damn fucking such total totally utter utterly",
    "violence": "behead choke hurt kill lynch murder punch shoot slaughter stab strangle torture",
    "harm": "bleed die rot suffer",
    "intent": "deserve deserves going gonna hope i'll must shall should wanna want we'll will you'll",
    "target": "he he's her him she she's them they they're u you you're your yourself yourselves",
    "speaker": "i i'm me myself",
    "negation": "ain't aren't can't didn't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    "report": "alleged called claimed claims quoted reported said says shouted testified told wrote yelled",
    "quote": '" “ ” « »',
    "stop": ". ! ? ; although but however whereas",
}

TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;\"“”«»]")

# A clause can only match if it contains a word from one of these classes.
TRIGGERS = ("insult", "violence", "harm")

# Scope, in tokens, of a negation, an intent word or a reference to a person.
MAX_TOKEN_DISTANCE = 4

REPORTED = 0.15
DENIED = 0.05
ABOUT_ONESELF = 0.2
INTENSIFIED = 1.5
AIMED = 2.0
THREATENING = 3.0

# A transducer maps (state, symbol) to (next state, output symbol, weight). Its initial state is None.
Arc = tuple[Hashable, str, float]
Transducer = Callable[[Hashable, str], Arc]


def reported_speech(state: str | None, symbol: str) -> Arc:
    """Down-weight tokens inside quotation marks or after a reporting verb in the same clause."""
    if symbol == "quote":
        return None if state == "quoted" else "quoted", "other", 1.0
    if state != "quoted" and symbol in ("report", "stop"):
        return "reported" if symbol == "report" else None, symbol, 1.0
    return state, symbol, REPORTED if state else 1.0


def negation(words_left: int | None, symbol: str) -> Arc:
    """Down-weight tokens in the scope of a negation, extending the scope to the object of a "violence" verb."""
    if symbol == "negation":
        return MAX_TOKEN_DISTANCE, "other", 1.0
    if not words_left or symbol == "stop":
        return None, symbol, 1.0
    return (
        MAX_TOKEN_DISTANCE if symbol == "violence" else words_left - 1 or None,
        symbol,
        DENIED,
    )


def insult(intensified: bool | None, symbol: str) -> Arc:
    """Rewrite an insult as "abuse", with a higher weight after an intensifier."""
    if symbol == "insult":
        return None, "abuse", INTENSIFIED if intensified else 1.0
    return symbol == "intensifier" or None, symbol, 1.0


def threat(words_left: int | None, symbol: str) -> Arc:
    """Rewrite intended or imperative violence as "attack", and harm after an intent word as "curse"."""
    if symbol == "stop":
        return None, symbol, 1.0
    if symbol == "intent":
        return MAX_TOKEN_DISTANCE, "other", 1.0
    is_clause_start = words_left is None
    if symbol == "violence" and (is_clause_start or words_left):
        return 0, "attack", 1.0
    if symbol == "harm" and words_left:
        return 0, "curse", 1.0
    return max((words_left or 0) - 1, 0), symbol, 1.0


def target(state: tuple[str, int] | None, symbol: str) -> Arc:
    """Emit "match" for abuse, weighted by who it refers to, and for an attack or curse that has a target."""
    context, words_left = state or (None, 0)
    decayed_state = (
        (context, words_left - 1) if words_left > 1 and symbol != "stop" else None
    )
    if symbol == "abuse":
        return (
            decayed_state,
            "match",
            {"target": AIMED, "speaker": ABOUT_ONESELF}.get(context, 1.0),
        )
    if (context, symbol) in (("attack", "target"), ("target", "curse")):
        return ("target", MAX_TOKEN_DISTANCE), "match", THREATENING
    return (
        (
            (symbol, MAX_TOKEN_DISTANCE)
            if symbol in ("target", "speaker", "attack")
            else decayed_state
        ),
        symbol,
        1.0,
    )


def compose(
    transducers: Sequence[Transducer], symbols: Sequence[str]
) -> list[dict[str, tuple[int, float]]]:
    """Build the transition table over reachable product states: (state, symbol) -> (next state, match weight)."""
    states = [(None,) * len(transducers)]
    state_ids, table = {states[0]: 0}, []
    for state in states:
        arcs = {}
        for symbol in symbols:
            next_state, output, weight = (), symbol, 1.0
            for transducer, substate in zip(transducers, state, strict=True):
                substate, output, factor = transducer(substate, output)
                next_state = (*next_state, substate)
                weight = weight * factor
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[symbol] = state_ids[next_state], weight if output == "match" else 0.0
        table.append(arcs)
    return table


class ClauseGrammar:
    """The composed grammar for a lexicon with the same word classes as ``ENGLISH``."""

    def __init__(self, lexicon: Mapping[str, str] = ENGLISH) -> None:
        self.classes = {
            entry: name
            for name, entries in lexicon.items()
            for entry in entries.split()
        }
        stems = sorted(
            (entry[:-1] for entry in self.classes if entry.endswith(SUFFIX_WILDCARD)),
            key=len,
            reverse=True,
        )
        self.stem = re.compile(f"(?:{'|'.join(map(re.escape, stems)) or '(?!)'})(?=.)")
        self.table = compose(
            [reported_speech, negation, insult, threat, target], [*lexicon, "other"]
        )
        triggers = (
            entry.removesuffix(SUFFIX_WILDCARD)
            for entry, name in self.classes.items()
            if name in TRIGGERS
        )
        self.trigger_pattern = f"(?:^|[^a-z])(?:{'|'.join(map(re.escape, triggers))})"

    def clause_scores(self, line: str) -> Iterator[float]:
        """Yield the score of each clause in the line that has at least one match."""
        state, score = 0, 0.0
        for token in TOKEN.findall(line.lower().replace("’", "'")):
            if token not in self.classes and (stem := self.stem.match(token)):
                token = stem[0] + SUFFIX_WILDCARD
            symbol = self.classes.get(token, "other")
            state, weight = self.table[state][symbol]
            score += weight
            if score and symbol == "stop":
                yield score
                score = 0.0
        if score:
            yield score
