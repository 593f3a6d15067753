"""Column-level building blocks: time of day (``timeofday``), slot grids (``grid``),
exchange symbols (``symbols``) and named intraday statistics (``stats``).

The package imports none of its modules eagerly, so :mod:`tickforge.market` can use
:mod:`tickforge.functions.timeofday` while :mod:`tickforge.functions.grid` uses the
market constants.
"""
