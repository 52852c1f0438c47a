"""contrail: an airline on-time warehouse built on Spark DataFrames.

Raw monthly flight records (all text, in the 109-column layout of the public
on-time files) are staged, typed into a star schema with deterministic keys,
checked, and reported on.  Every operator is a ``DataFrame -> DataFrame``
function; jobs that read and write tables live in :mod:`contrail.plans`.
"""

__version__ = "0.1.0"
