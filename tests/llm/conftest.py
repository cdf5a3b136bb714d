from hypothesis import HealthCheck, settings

# Disable timing checks: property tests compete with Spark for resources, so their timings are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside_spark")
