"""Registry of all predefined jobs, keyed by name."""

import inspect

from keyfold.jobs import (
    audits,
    builds,
    drills,
    estimates,
    learned,
    loads,
    measurements,
    merges,
    publishing,
    views,
)

JOBS = {
    name: member
    for module in (
        loads,
        builds,
        views,
        publishing,
        drills,
        merges,
        audits,
        measurements,
        estimates,
        learned,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
