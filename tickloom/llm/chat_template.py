"""Declarative chat templates that define turn markers, valid role order and loss masking."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property

START, REJECTED = "start", "rejected"

# Transition table: state -> {allowed role: next state}.
ALTERNATING_TURNS = {
    START: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "informed"},
    "informed": {"assistant": "answered", "tool": "informed"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The defaults are the ChatML markers. In roles and texts, ``escape`` is inserted after the first
    character of every control string, and literal escape characters are doubled. This prevents
    marker injection, leaves ordinary text unchanged, and is always reversible.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: Collection[str] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TURNS.copy
    )
    final_states: Collection[str] = ("answered",)
    loss_roles: Collection[str] = ("assistant",)
    loss_on_closing: bool = False

    def __post_init__(self):
        controls = self._controls
        if min(map(len, controls)) < 2 or not self.after_role:
            raise ValueError(
                "Control strings need two characters, and after_role needs one"
            )
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ValueError(
                "The first character of a control string must not recur in any"
            )
        if len(self.escape) != 1 or self.escape in "".join(
            [*controls, self.after_role]
        ):
            raise ValueError("escape must be one character that no marker contains")

    @property
    def _controls(self) -> list[str]:
        return [self.opening, self.closing, *self.other_controls]

    @cached_property
    def states(self) -> list[str]:
        next_states = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        return sorted({START, REJECTED, *self.transitions, *next_states})

    def step(self, state: str, role: str | None) -> str:
        """Return the next state. An out-of-order turn leads to the absorbing ``REJECTED`` state."""
        return self.transitions.get(state, {}).get(role, REJECTED)

    def protect(self, text: str) -> str:
        text = text.replace(self.escape, 2 * self.escape)
        for control in self._controls:
            text = text.replace(control, control[0] + self.escape + control[1:])
        return text

    def restore(self, escaped: str) -> str:
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", escaped)

    def render(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Render a turn as a list of (text, has_loss) segments."""
        has_loss = role in self.loss_roles
        role_end = self.after_role[0]
        pattern = f"(?s){re.escape(self.escape)}.|{re.escape(role_end)}"
        escaped_role = re.sub(
            pattern, lambda match: self.escape + match[0][-1], self.protect(role)
        )
        return [
            (self.opening + escaped_role + self.after_role, False),
            (self.protect(text), has_loss),
            (self.closing, has_loss and self.loss_on_closing),
            (self.separator, False),
        ]

    @cached_property
    def _turn(self) -> re.Pattern:
        parts = (
            self.opening,
            self.escape,
            self.after_role,
            self.closing + self.separator,
        )
        opening, escape, after_role, ending = map(re.escape, parts)
        role = f"(?:{escape}.|[^{re.escape(self.after_role[0])}])*+"
        return re.compile(f"{opening}({role}){after_role}(.*?){ending}", re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into the original (role, text) pair of each turn."""
        turns, position = [], 0
        while position < len(formatted):
            match = self._turn.match(formatted, position)
            if not match:
                raise ValueError(f"No turn begins at character {position}")
            turns.append((self.restore(match[1]), self.restore(match[2])))
            position = match.end()
        return turns
