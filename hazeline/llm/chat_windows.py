"""Split a conversation into windows using prefix sums of its turns' token counts."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from hazeline.llm.chat_template import ASSISTANT, ROLE_MARKERS, WINDOW_START


@dataclass(frozen=True)
class Budget:
    """Per-window limits on total tokens and on the turns and tokens repeated as history."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


class Turn(NamedTuple):
    """A rendered turn, including its markers. It is identified by `start`, its token offset in the conversation."""

    start: int
    n_tokens: int
    role: str | None
    text: str | None


def choose_span(
    prefix_sums: Sequence[int],
    is_target: Sequence[bool],
    start: int,
    available_tokens: int,
    budget: Budget,
) -> tuple[int, int]:
    """Return the history start index and exclusive end index of a window whose new turns begin at `start`.

    `prefix_sums[i]` is the token count before turn `i`. The first new turn takes priority over history. Unless all
    remaining turns fit, the span ends at its last assistant turn, so that a question stays with its answer.
    """
    history_budget = min(
        budget.history_tokens,
        available_tokens - (prefix_sums[start + 1] - prefix_sums[start]),
    )
    history_start = min(
        start,
        max(
            start - budget.history_turns,
            bisect_left(prefix_sums, prefix_sums[start] - history_budget),
        ),
    )
    end = max(
        start + 1,
        bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens) - 1,
    )
    if end < len(is_target):
        end = next(
            (
                candidate
                for candidate in range(end, start, -1)
                if is_target[candidate - 1]
            ),
            end,
        )
    return history_start, end


class ConversationSlice:
    """Consecutive turns of a conversation, plus its first `system` turn, which may be outside the slice.

    A window is identified by the token offset of its first new turn. It matches the window built from the full
    conversation if the slice has every turn starting from `history_tokens` before that offset to `tokens` after it.
    """

    def __init__(
        self, turns: list[Turn], system: Turn | None, budget: Budget, overhead: int
    ):
        self.turns = turns
        self.system = system
        self.budget = budget
        self.overhead = overhead
        self.sums = [
            *(turn.start for turn in turns),
            turns[-1].start + turns[-1].n_tokens,
        ]
        self.is_target = [turn.role == ASSISTANT for turn in turns]

    def windows(self, start_offset: int, end_offset: int) -> Iterator[dict]:
        """Yield the window at `start_offset` and all subsequent windows that start before `end_offset`."""
        start = bisect_left(self.sums, start_offset)
        while self.sums[start] < min(end_offset, self.sums[-1]):
            context, end = self._span(start)
            yield self._window(context, self.turns[start:end])
            start = end

    def passages(
        self, start_offset: int, end_offset: int
    ) -> list[tuple[int, int, int]]:
        """Return a transition for each possible start of the first window at or after `start_offset`.

        A transition holds that start, the offset of the first window at or after `end_offset`, and the number of
        windows in between. Window chains converge quickly and are memoized, so each is traversed only once.
        """
        memo: dict[int, tuple[int, int]] = {}
        first = bisect_left(self.sums, start_offset)
        stop = bisect_left(self.sums, min(end_offset, self.sums[-1]))
        candidate_starts = range(
            first,
            min(bisect_right(self.sums, self.sums[first] + self.budget.tokens), stop),
        )
        for start in candidate_starts:
            chain = []
            while start < stop and start not in memo:
                chain.append(start)
                _, start = self._span(start)
            exit_offset, n_windows = memo.get(start, (self.sums[start], 0))
            memo |= {
                index: (exit_offset, n_windows + n_steps)
                for n_steps, index in enumerate(reversed(chain), 1)
            }
        return [(self.sums[start], *memo[start]) for start in candidate_starts]

    def _span(self, start: int) -> tuple[list[Turn], int]:
        system = (
            [self.system]
            if self.system and self.system.start < self.sums[start]
            else []
        )
        available_tokens = (
            self.budget.tokens - self.overhead - sum(turn.n_tokens for turn in system)
        )
        history_start, end = choose_span(
            self.sums, self.is_target, start, available_tokens, self.budget
        )
        return (
            system
            + [turn for turn in self.turns[history_start:start] if turn not in system],
            end,
        )

    def _window(self, context: list[Turn], new_turns: list[Turn]) -> dict:
        opener, closer = ROLE_MARKERS[ASSISTANT]
        prefix = WINDOW_START + "".join(turn.text for turn in context)
        char_offsets = accumulate(
            (len(turn.text) for turn in new_turns), initial=len(prefix)
        )
        n_tokens = self.overhead + sum(turn.n_tokens for turn in context + new_turns)
        return {
            "text": prefix + "".join(turn.text for turn in new_turns),
            "n_tokens": n_tokens,
            "over_budget": n_tokens > self.budget.tokens,
            "n_context_turns": len(context),
            "loss_spans": [
                (offset + len(opener), len(turn.text) - len(opener + closer))
                for offset, turn in zip(char_offsets, new_turns)
                if turn.role == ASSISTANT
            ],
        }
