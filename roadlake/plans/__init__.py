"""Query plans: compositions of sources and operators, one per named report or job."""
