"""Cancer incidence, survival, clinical trials and drug safety."""
