-- What a valid time text looks like, and one that names no zone and so is in UTC.
SELECT '([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
           || '(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?' AS valid,
       'T[\d:.]+$' AS zoneless
