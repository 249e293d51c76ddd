"""DataFrame -> DataFrame operators that the jobs in :mod:`candela.plans` chain."""
