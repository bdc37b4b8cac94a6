"""quarry: Spark jobs for log, travel, bid and sensor data.

Readers and parsers live in :mod:`quarry.sources`, column rules in
:mod:`quarry.functions`, DataFrame operators in :mod:`quarry.operators`,
whole jobs in :mod:`quarry.plans` and streaming jobs in
:mod:`quarry.streaming`. ``python -m quarry`` runs a job from the command line.
"""

__version__ = "0.1.0"
