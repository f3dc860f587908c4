"""Metadata-only change detection for the raw tables that a derived table was built from."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Edition:
    """A version of the raw tables, identified by their ``source`` directory and the ``signature`` of their files.

    A different directory may contain only part of a feed, so its version supersedes another source's only if it
    is ``binding`` (authoritative), as is the version that a warehouse was loaded from.
    """

    source: str = ""
    signature: str = ""
    binding: bool = False

    @classmethod
    def noted_in(cls, metadata: dict, binding: bool = False) -> "Edition":
        return cls(*metadata.get("edition", ()), binding=binding)

    @property
    def note(self) -> list[str]:
        """The value that a derived table stores under the ``edition`` metadata key."""
        return [self.source, self.signature]

    def supersedes(self, previous: "Edition") -> bool:
        return self.note != previous.note and (
            self.binding or self.source == previous.source
        )
