"""Inverse projection of coordinates to longitude/latitude degrees, as native Spark expressions.

A coordinate reference system (CRS) is a struct (``CRS_TYPE``) built from an EPSG code or the WKT of a ``.prj`` file.
The supported conformal projections are Mercator, transverse Mercator and conformal conic, with polar stereographic as
its limiting case. The supported equal-area projections are Albers and Lambert azimuthal. Formulas follow Snyder, "Map
Projections: A Working Manual" (1987), and Karney, "On auxiliary latitudes" (2023). No datum shift is applied, so legacy
national datums can be off by up to a few hundred metres; use :func:`has_legacy_datum` to flag them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEGREES, WEB_MERCATOR = 4326, 3857

# CRS parameters and their defaults. Angles are in degrees and offsets are in the linear unit of the CRS.
_DEFAULT_CRS_PARAMS = {
    "radius": 6378137,
    "flattening": "1 / 298.257223563D",
    "unit": 1,
    "scale": 1,
    "easting": 0,
    "northing": 0,
    "meridian": 0,
    "origin": 0,
    "parallel_1": 0,
    "parallel_2": 0,
}
CRS_TYPE = f"struct<method: string, {', '.join(f'{name}: double' for name in _DEFAULT_CRS_PARAMS)}>"

_GRS80 = {"flattening": "1 / 298.257222101D"}
_AIRY = {"radius": 6377563.396, "flattening": "1 / 299.3249646D"}
# EPSG definitions of the standard projections for the United States, Europe, France and Great Britain.
_REGIONAL_CRS_PARAMS = {
    5070: {
        "method": "'albers'",
        **_GRS80,
        "meridian": -96,
        "origin": 23,
        "parallel_1": 29.5,
        "parallel_2": 45.5,
    },
    3035: {
        "method": "'azimuthal'",
        **_GRS80,
        "meridian": 10,
        "origin": 52,
        "easting": 4321000,
        "northing": 3210000,
    },
    2154: {
        "method": "'conic'",
        **_GRS80,
        "meridian": 3,
        "origin": 46.5,
        "easting": 700000,
        "northing": 6600000,
    }
    | {"parallel_1": 49, "parallel_2": 44},
    27700: {
        "method": "'transverse'",
        **_AIRY,
        "meridian": -2,
        "origin": 49,
        "easting": 400000,
        "northing": -100000,
    }
    | {"scale": 0.9996012717},
}


def _crs_struct_sql(method: str, **overrides: object) -> str:
    values = (
        f"coalesce(double({overrides.get(name, 'NULL')}), {default})"
        for name, default in _DEFAULT_CRS_PARAMS.items()
    )
    return f"CAST(struct({method}, {', '.join(values)}) AS {CRS_TYPE})"


def crs_from_epsg(code: str) -> Column:
    """Return the CRS struct for an EPSG code, or null if the code is unsupported."""

    def utm_crs_sql(northing: int) -> str:
        meridian = f"{code} % 100 * 6 - 183"
        return _crs_struct_sql(
            "'transverse'",
            meridian=meridian,
            scale=0.9996,
            easting=500_000,
            northing=northing,
        )

    def polar_crs_sql(pole: int, parallel: int, meridian: int) -> str:
        return _crs_struct_sql(
            "'polar'", origin=pole, parallel_1=parallel, meridian=meridian
        )

    regional_cases = (
        f"WHEN {code} = {epsg} THEN {_crs_struct_sql(**params)}"
        for epsg, params in _REGIONAL_CRS_PARAMS.items()
    )
    # Geographic WGS 84, NAD83 and ETRS89; Web and World Mercator; UTM zones; common polar stereographic projections.
    return F.expr(f"""CASE {" ".join(regional_cases)}
        WHEN {code} IN ({DEGREES}, 4269, 4258) THEN {_crs_struct_sql("'degrees'")}
        WHEN {code} = {WEB_MERCATOR} THEN {_crs_struct_sql("'mercator'", flattening=0)}
        WHEN {code} = 3395 THEN {_crs_struct_sql("'mercator'")}
        WHEN {code} BETWEEN 32601 AND 32660 OR {code} BETWEEN 26901 AND 26923 OR {code} BETWEEN 25828 AND 25838
            THEN {utm_crs_sql(0)}
        WHEN {code} BETWEEN 32701 AND 32760 THEN {utm_crs_sql(10_000_000)}
        WHEN {code} = 3413 THEN {polar_crs_sql(90, 70, -45)}
        WHEN {code} = 3995 THEN {polar_crs_sql(90, 71, 0)}
        WHEN {code} = 3031 THEN {polar_crs_sql(-90, -71, 0)}
    END""")


def crs_from_prj(wkt: str) -> Column:
    """Parse the WKT of a ``.prj`` file into a CRS struct, or null if it is truncated or unsupported."""

    def extract_number(prefix: str) -> str:
        return rf"try_cast(regexp_extract({wkt}, r'(?is){prefix}\s*([-+.0-9eE]+)') AS DOUBLE)"

    def extract_parameter(names: str) -> str:
        return extract_number(rf'PARAMETER\["(?:{names})",')

    def projection_is(names: str) -> str:
        return rf"""{wkt} RLIKE r'(?i)PROJECTION\["(?:{names})"'"""

    is_polar = projection_is("Polar_Stereographic|Stereographic_(North|South)_Pole")
    is_pseudo_mercator = (
        f"{projection_is('Mercator_1SP')} AND {wkt} RLIKE '(?i)Pseudo.Mercator'"
    )
    is_spherical = (
        f"{projection_is('Mercator_Auxiliary_Sphere')} OR {is_pseudo_mercator}"
    )
    unquoted = f"""regexp_replace({wkt}, '"[^"]*"?', '')"""
    method = rf"""CASE
        WHEN regexp_count({unquoted}, r'\[') != regexp_count({unquoted}, r'\]') THEN NULL
        WHEN {wkt} NOT RLIKE r'(?is)PRIMEM\["Greenwich".*UNIT\["Degree"' THEN NULL
        WHEN {wkt} RLIKE r'\A\s*GEOGCS' THEN 'degrees'
        WHEN {projection_is("Mercator(_[12]SP|_Auxiliary_Sphere)?")} THEN 'mercator'
        WHEN {projection_is("Transverse_Mercator|Gauss_Kruger")} THEN 'transverse'
        WHEN {projection_is("Lambert_Conformal_Conic(_[12]SP)?")} THEN 'conic'
        WHEN {is_polar} THEN 'polar'
        WHEN {projection_is("Albers(_Conic_Equal_Area)?")} THEN 'albers'
        WHEN {projection_is("Lambert_Azimuthal_Equal_Area")} THEN 'azimuthal'
    END"""
    origin = extract_parameter("latitude_of_origin|latitude_of_center")
    parallel = f"coalesce({extract_parameter('standard_parallel_1')}, {origin})"
    inverse_flattening = extract_number(r'SPHEROID\["[^"]*",[^,]*,')
    crs = _crs_struct_sql(
        method,
        radius=extract_number(r'SPHEROID\["[^"]*",'),
        flattening=f"if({is_spherical} OR {inverse_flattening} = 0, 0, try_divide(1, {inverse_flattening}))",
        unit=extract_number(r'.*UNIT\["[^"]*",'),
        scale=extract_parameter("scale_factor"),
        easting=extract_parameter("false_easting"),
        northing=extract_parameter("false_northing"),
        meridian=extract_parameter(
            "central_meridian|longitude_of_origin|longitude_of_center"
        ),
        origin=f"if({is_polar}, 90 * sign({parallel}), {origin})",
        parallel_1=parallel,
        parallel_2=f"coalesce({extract_parameter('standard_parallel_2')}, {parallel})",
    )
    return F.expr(f"if({method} IS NULL, NULL, {crs})")


def has_legacy_datum(crs: str) -> Column:
    """Check whether the CRS ellipsoid differs from WGS 84, which leaves converted coordinates slightly offset."""
    return F.abs(F.col(f"{crs}.radius") - _DEFAULT_CRS_PARAMS["radius"]) > 1


def _fourier_series_sql(coefficients: list[str], term: str) -> str:
    """Build a Fourier series in the third flattening ``n``. ``{j}`` in ``term`` stands for the angle multiplier."""
    return " + ".join(
        f"({value}) * {term.format(j=2 * order)}"
        for order, value in enumerate(coefficients, start=1)
    )


# Series are truncated at third order in n, which gives millimetre accuracy.
_RECTIFYING_COEFFS = [
    "-3 * n / 2 + 9 * n * n * n / 16",
    "15 * n * n / 16",
    "-35 * n * n * n / 48",
]
_KRUEGER_COEFFS = [
    "n / 2 - 2 * n * n / 3 + 37 * n * n * n / 96",
    "n * n / 48 + n * n * n / 15",
    "17 * n * n * n / 480",
]
_GEODETIC_COEFFS = [
    "2 * n - 2 * n * n / 3 - 2 * n * n * n",
    "7 * n * n / 3 - 8 * n * n * n / 5",
    "56 * n * n * n / 15",
]
_FROM_AUTHALIC_COEFFS = [
    "4 * n / 3 + 4 * n * n / 45 - 16 * n * n * n / 35",
    "46 * n * n / 45 + 152 * n * n * n / 945",
    "3044 * n * n * n / 2835",
]


def _let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and exposes it to ``body`` as ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _projection_constants(crs: str) -> dict[str, str]:
    """Return SQL for the constants that depend only on the CRS. Each expression may reference earlier ones by name.

    ``n`` is the third flattening, ``e`` the eccentricity and ``cone`` the cone constant. ``size`` is the length used to
    normalise projected coordinates, and ``start`` is the normalised northing of the origin. Equal-area projections also
    need ``polar_cap``, the area from the equator to the pole. Albers needs ``equator``, the squared radius of the
    projected equator. Lambert azimuthal needs ``centre``, the authalic latitude of the origin, and ``stretch``, the
    correction that gives true scale there.
    """

    def clamped_latitude(name: str) -> str:
        # Clamp to avoid the singularity: true scale at the pole is the limit as the standard parallel approaches it.
        return f"radians(least(greatest({crs}.{name}, -89.99999D), 89.99999D))"

    def isometric_latitude(name: str) -> str:
        return f"(asinh(tan(abs({clamped_latitude(name)}))) * sign({crs}.{name}) - e * atanh(e * sin({clamped_latitude(name)})))"

    def parallel_radius(name: str) -> str:
        return f"(cos({clamped_latitude(name)}) / sqrt(1 - pow(e * sin({clamped_latitude(name)}), 2)))"

    def zone_area(sin_lat: str) -> str:
        return f"if(e = 0, 2 * {sin_lat}, (1 - e * e) * ({sin_lat} / (1 - pow(e * {sin_lat}, 2)) + atanh(e * {sin_lat}) / e))"

    area_0, area_1, area_2 = (
        zone_area(f"sin(radians({crs}.{name}))")
        for name in ("origin", "parallel_1", "parallel_2")
    )
    albers_cone_constant = f"""try_divide(
        pow({parallel_radius("parallel_1")}, 2) - pow({parallel_radius("parallel_2")}, 2), {area_2} - {area_1})"""
    origin = f"radians({crs}.origin)"
    conformal_cone_constant = f"""try_divide(ln({parallel_radius("parallel_1")} / {parallel_radius("parallel_2")}),
        {isometric_latitude("parallel_2")} - {isometric_latitude("parallel_1")})"""
    return {
        "n": f"{crs}.flattening / (2 - {crs}.flattening)",
        "e": f"sqrt({crs}.flattening * (2 - {crs}.flattening))",
        "cone": f"""CASE {crs}.method WHEN 'polar' THEN sign({origin})
            WHEN 'albers' THEN coalesce({albers_cone_constant}, sin({clamped_latitude("parallel_1")}))
            WHEN 'conic' THEN coalesce({conformal_cone_constant}, sin({clamped_latitude("parallel_1")})) ELSE 0D END""",
        "polar_cap": zone_area("1D"),
        "equator": f"pow({parallel_radius('parallel_1')}, 2) + cone * {area_1}",
        "centre": f"asin({area_0} / polar_cap)",
        "stretch": f"""if(abs({crs}.origin) = 90, 1D,
            {parallel_radius("origin")} / sqrt(polar_cap / 2) / cos(centre))""",
        "size": f"""nullif(try_divide({crs}.radius * {crs}.scale, {crs}.unit), 0) * CASE {crs}.method
            WHEN 'transverse' THEN (1 + n * n / 4) / (1 + n)
            WHEN 'albers' THEN try_divide(1, cone)
            WHEN 'azimuthal' THEN sqrt(polar_cap / 2)
            WHEN 'mercator' THEN {parallel_radius("parallel_1")}
            ELSE {parallel_radius("parallel_1")} * try_divide(exp(cone * {isometric_latitude("parallel_1")}), cone) END""",
        "start": f"""CASE {crs}.method
            WHEN 'transverse' THEN {origin} + {_fourier_series_sql(_RECTIFYING_COEFFS, f"sin({{j}} * {origin})")}
            WHEN 'albers' THEN -sqrt(equator - cone * {area_0})
            WHEN 'conic' THEN -exp(-cone * {isometric_latitude("origin")}) ELSE 0D END""",
    }


def _inverse_projection_sql(xy: str, crs: str) -> str:
    """Build SQL that normalises a projected position, maps it to an auxiliary sphere, and then to the ellipsoid."""
    normalised_xy = f"""named_struct('x', ({xy}[0] - {crs}.easting) / size,
                                'y', ({xy}[1] - {crs}.northing) / size + start)"""
    krueger_corrected = f"""named_struct('x', p.x - ({_fourier_series_sql(_KRUEGER_COEFFS, "cos({j} * p.y) * sinh({j} * p.x)")}),
                                 'y', p.y - ({_fourier_series_sql(_KRUEGER_COEFFS, "sin({j} * p.y) * cosh({j} * p.x)")}))"""
    # In the azimuthal projection, ``up`` is the cosine of the angular distance from the centre.
    east = "p.x / stretch * sqrt((1 + up) / 2)"
    north = "p.y * stretch * sqrt((1 + up) / 2)"
    azimuthal_lon_lat = f"""array(atan2({east}, up * cos(centre) - {north} * sin(centre)),
                       asin(up * sin(centre) + {north} * cos(centre)))"""
    spherical_lon_lat = f"""CASE {crs}.method
        WHEN 'albers' THEN array(atan2(p.x, -p.y) / cone, asin((equator - p.x * p.x - p.y * p.y) / cone / polar_cap))
        WHEN 'azimuthal' THEN {_let_sql("up", "1 - (pow(p.x / stretch, 2) + pow(p.y * stretch, 2)) / 2", azimuthal_lon_lat)}
        WHEN 'mercator' THEN array(p.x, atan(sinh(p.y)))
        WHEN 'transverse' THEN {_let_sql("q", krueger_corrected, "array(atan2(sinh(q.x), cos(q.y)), asin(sin(q.y) / cosh(q.x)))")}
        ELSE array(atan2(p.x, -p.y) / cone, pi() / 2 - 2 * atan(pow(hypot(p.x, p.y), try_divide(1, cone)))) END"""
    # Mercator coordinates may intentionally extend past the antimeridian, so only wrap the other projections.
    wrapped_lon = (
        f"if(abs(x) > 180 AND {crs}.method != 'mercator', x - 360 * sign(x), x)"
    )
    authalic_correction, conformal_correction = (
        _fourier_series_sql(coefficients, "sin({j} * g[1])")
        for coefficients in (_FROM_AUTHALIC_COEFFS, _GEODETIC_COEFFS)
    )
    geodetic_lon_lat = f"""array({_let_sql("x", f"{crs}.meridian + degrees(g[0])", wrapped_lon)},
        degrees(g[1] + if({crs}.method IN ('albers', 'azimuthal'), {authalic_correction}, {conformal_correction})))"""
    return _let_sql(
        "p", normalised_xy, _let_sql("g", spherical_lon_lat, geodetic_lon_lat)
    )


def _transform_positions_sql(shape: str, position_sql: str) -> str:
    return f"transform({shape}, rings -> transform(rings, ring -> transform(ring, xy -> {position_sql})))"


def to_degrees(shape: str, crs: str) -> Column:
    """Convert every position of a shape to longitude/latitude degrees, dropping altitudes."""
    position_sql = f"if({crs}.method = 'degrees', slice(xy, 1, 2), {_inverse_projection_sql('xy', crs)})"
    shape_sql = _transform_positions_sql(shape, position_sql)
    for name, value in reversed(_projection_constants(crs).items()):
        shape_sql = _let_sql(name, value, shape_sql)
    return F.expr(shape_sql)


def web_crs_to_degrees(shape: str, epsg: str) -> Column:
    """Convert like :func:`to_degrees`, but only from degrees or Web Mercator, for much faster query planning."""
    radius = _DEFAULT_CRS_PARAMS["radius"]
    unprojected = (
        f"array(degrees(xy[0] / {radius}), degrees(atan(sinh(xy[1] / {radius}))))"
    )
    return F.expr(
        _transform_positions_sql(
            shape, f"if({epsg} = {WEB_MERCATOR}, {unprojected}, slice(xy, 1, 2))"
        )
    )
