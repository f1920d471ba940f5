"""Resumable loads made of separately committed steps.

Each step is committed together with its progress marker. Rerunning an interrupted load with the
same ``load_id`` resumes at the first uncommitted step, whatever caused the interruption.
Rerunning a completed load is a no-op.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from playmart.sinks.changes import Change
from playmart.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

Step = Callable[[Warehouse], list[Change]]


def run_steps(
    warehouse: Warehouse,
    load_id: str,
    steps: Mapping[str, Step],
    stop_after: str | None = None,
) -> list[str]:
    """Commit the pending steps of ``load_id`` in order and return the names of those that ran."""
    if stop_after is not None and stop_after not in steps:
        raise ValueError(f"Unknown step {stop_after!r}; the steps are {list(steps)}.")
    executed_steps = []
    for name, step in steps.items():
        progress_key = f"load/{load_id}/{name}"
        if warehouse.progress(progress_key):
            log.info("Step %s of load %s is already committed", name, load_id)
        else:
            warehouse.commit(*step(warehouse), progress={progress_key: 1})
            log.info("Committed step %s of load %s", name, load_id)
            executed_steps.append(name)
        if name == stop_after:
            break
    return executed_steps
