"""Business rules shared by the engagement models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from studytrail.functions.sql import text_literal


@dataclass(frozen=True)
class Rules:
    """Configuration for prompt detection, activity window length and video watch thresholds.

    Attributes:
        prompt_direction: Direction of the messages that can open an activity window.
        prompt_types: Message types that open an activity window.
        horizon_days: Length of a student's last window, which has no later prompt to close it.
        watched_above: A video counts as watched when its progress exceeds this percentage.
        watched_through: Minimum progress percentage for a video to count as watched through.
        report_grade: The grade that the cumulative mart reports on.
        unset_clock: Timestamps at or before this come from unset clocks and aren't engagement.
    """

    prompt_direction: str = "outbound"
    prompt_types: tuple[str, ...] = (
        "video_link",
        "quiz_start_prompt",
        "project_prompt",
    )
    horizon_days: int = 7
    watched_above: float = 0.0
    watched_through: float = 80.0
    report_grade: int = 7
    unset_clock: datetime = datetime(1900, 1, 1)

    def __post_init__(self) -> None:
        if not self.prompt_types:
            raise ValueError("prompt_types must name at least one message type")
        if self.horizon_days < 1:
            raise ValueError("horizon_days must be at least 1")

    @property
    def is_prompt(self) -> str:
        """SQL predicate that matches prompt messages."""
        types = ", ".join(map(text_literal, self.prompt_types))
        return f"(direction = {text_literal(self.prompt_direction)} AND message_type IN ({types}))"


DEFAULT_RULES = Rules()
