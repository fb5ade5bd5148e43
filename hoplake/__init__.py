"""A medallion (bronze, silver, gold) data lake for a paginated brewery directory.

``hoplake.plans.jobs`` provides the scheduler entry points, ``hoplake.queries`` exposes every job
and report as a function of an input table directory, and ``hoplake.cli`` implements the CLI.
"""
