"""Delay models fitted on all flights: OLS with diagnostics, robust regression and a late-arrival classifier."""
