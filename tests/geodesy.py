"""Independent iterative geodesic distance, used as a reference for the closed-form implementation."""

import math


def geodesic_miles(origin, destination) -> float:
    """Return the miles between (latitude, longitude) pairs using Vincenty's inverse formula (1975) on WGS-84."""
    a, f = 6378137.0, 1 / 298.257223563
    u1, u2 = (
        math.atan((1 - f) * math.tan(math.radians(point[0])))
        for point in (origin, destination)
    )
    lam = delta_lon = math.radians(destination[1] - origin[1])
    for _ in range(50):
        north_component = math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(
            u2
        ) * math.cos(lam)
        sin_arc = math.hypot(math.cos(u2) * math.sin(lam), north_component)
        cos_arc = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(
            lam
        )
        arc = math.atan2(sin_arc, cos_arc)
        sin_azimuth = math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_arc
        cos2_azimuth = 1 - sin_azimuth**2
        cos_2sigma_m = cos_arc - 2 * math.sin(u1) * math.sin(u2) / cos2_azimuth
        c = f / 16 * cos2_azimuth * (4 + f * (4 - 3 * cos2_azimuth))
        lam = delta_lon + (1 - c) * f * sin_azimuth * (
            arc + c * sin_arc * (cos_2sigma_m + c * cos_arc * (2 * cos_2sigma_m**2 - 1))
        )
    u_sq = cos2_azimuth * (1 / (1 - f) ** 2 - 1)
    coeff_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    coeff_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner_term = cos_arc * (2 * cos_2sigma_m**2 - 1) - coeff_b / 6 * cos_2sigma_m * (
        4 * sin_arc**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return (
        a
        * (1 - f)
        * coeff_a
        * (arc - coeff_b * sin_arc * (cos_2sigma_m + coeff_b / 4 * inner_term))
        / 1609.344
    )
