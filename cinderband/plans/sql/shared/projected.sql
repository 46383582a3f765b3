-- Adds x and y in EPSG:7856 to the relation positions(lon, lat, shift, ...).
with constants as (
    select *, 6378137.0::double as _a, 1 / 298.257222101::double as _f, _f * (2 - _f) as _e2,
           _f / (2 - _f) as _n, pi() / 648000 as _second,
           abs(lon) <= 180 and abs(lat) <= 90 as _ok,
           radians(if(_ok, lon, 153)) as _lambda, radians(if(_ok, lat, 0)) as _phi
    from positions
), geocentric as (
    select *, _a / sqrt(1 - _e2 * sin(_phi) ^ 2) as _nu, 1 - 0.009994e-6 as _scale,
           _nu * cos(_phi) * cos(_lambda) as _gx, _nu * cos(_phi) * sin(_lambda) as _gy,
           _nu * (1 - _e2) * sin(_phi) as _gz,
           -0.0394924 * _second as _rx, -0.0327221 * _second as _ry, -0.0328979 * _second as _rz
    from constants
), moved as (
    select *, 0.06155 + _scale * (_gx + _rz * _gy - _ry * _gz) as _mx,
           -0.01087 + _scale * (-_rz * _gx + _gy + _rx * _gz) as _my,
           -0.04019 + _scale * (_ry * _gx - _rx * _gy + _gz) as _mz
    from geocentric
), reduced as (
    select *, sqrt(_mx ^ 2 + _my ^ 2) as _p, atan2(_mz, (1 - _f) * _p) as _beta from moved
), on_datum as (
    select *, if(shift, atan2(_my, _mx), _lambda) - radians(153) as _l,
           sin(if(shift,
                  atan2(_mz + _e2 * _a / (1 - _f) * sin(_beta) ^ 3, _p - _e2 * _a * cos(_beta) ^ 3),
                  _phi)) as _s
    from reduced
), conformal as (
    select *, sinh(atanh(_s) - sqrt(_e2) * atanh(sqrt(_e2) * _s)) as _t from on_datum
), sphere as (
    select *, atan2(_t, cos(_l)) as _xi, atanh(sin(_l) / sqrt(1 + _t * _t)) as _eta,
           0.9996 * _a / (1 + _n) * (1 + _n ^ 2 / 4 + _n ^ 4 / 64) as _r,
           [_n / 2 - 2 * _n ^ 2 / 3 + 5 * _n ^ 3 / 16 + 41 * _n ^ 4 / 180,
            13 * _n ^ 2 / 48 - 3 * _n ^ 3 / 5 + 557 * _n ^ 4 / 1440,
            61 * _n ^ 3 / 240 - 103 * _n ^ 4 / 140,
            49561 * _n ^ 4 / 161280] as _alpha
    from conformal
)
select columns('^[^_].*'),
       if(_ok, 500000 + _r * (_eta + list_sum(list_transform(
           _alpha, lambda c, j: c * cos(2 * j * _xi) * sinh(2 * j * _eta)))), null) as x,
       if(_ok, 10000000 + _r * (_xi + list_sum(list_transform(
           _alpha, lambda c, j: c * sin(2 * j * _xi) * cosh(2 * j * _eta)))), null) as y
from sphere
