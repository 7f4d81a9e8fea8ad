"""Running dependent job steps in order: a step that fails is recorded and only the steps
that depend on it are skipped; independent steps still run."""

from __future__ import annotations

from collections.abc import Callable, Sequence


class StepRunner:
    def __init__(self):
        self.results: dict[str, object] = {}
        self.failed: dict[str, Exception | str] = {}

    def run(self, name: str, deps: Sequence[str], make: Callable[[], object]):
        """Runs ``make`` unless a dependency failed; returns its result or None."""
        missing = [d for d in deps if d in self.failed]
        if missing:
            self.failed[name] = f"skipped: {', '.join(missing)} failed"
            return None
        try:
            self.results[name] = make()
        except Exception as exc:
            self.failed[name] = exc
            return None
        return self.results[name]

    def require(self, name: str):
        """The result of a step that must have succeeded."""
        if name in self.failed:
            cause = next((x for x in self.failed.values() if isinstance(x, Exception)), None)
            raise RuntimeError(f"step {name} did not complete: {self.failed}") from cause
        return self.results[name]
