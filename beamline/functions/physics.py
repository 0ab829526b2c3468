"""Relativistic factors and emittance as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Proton rest mass in MeV.
PROTON_MASS_MEV = 938.272046


def gamma_rel(energy_gev: Column, m0: float = PROTON_MASS_MEV) -> Column:
    """Lorentz factor of a beam of ``energy_gev`` (kinetic energy, GeV)."""
    return (F.lit(1000.0) * energy_gev + F.lit(m0)) / F.lit(m0)


def beta_rel(energy_gev: Column, m0: float = PROTON_MASS_MEV) -> Column:
    """Velocity over the speed of light."""
    g = gamma_rel(energy_gev, m0)
    return F.sqrt(F.lit(1.0) - F.lit(1.0) / (g * g))


def beta_gamma(energy_gev: Column, m0: float = PROTON_MASS_MEV) -> Column:
    """``sqrt(gamma^2 - 1)``, the factor turning geometric into normalised emittance."""
    g = gamma_rel(energy_gev, m0)
    return F.sqrt(g * g - F.lit(1.0))
