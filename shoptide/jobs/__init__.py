"""Job entry points. Each reads its sources, applies a plan and writes tables to an output folder.

A job can be rerun, or resumed after a crash, without losing or duplicating rows in its tables.
Every job returns its :class:`~shoptide.sources.outputs.Outputs`.
"""
