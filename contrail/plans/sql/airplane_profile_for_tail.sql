-- The page of tail N404ZZ: history, description and photos, when the tail occurs anywhere.
WITH h AS (
  SELECT TailNum,
         list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum, 'Origin': Origin,
               'Dest': Dest, 'TailNum': TailNum}
              ORDER BY FlightNum NULLS FIRST, FlightDate NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST,
                       Carrier NULLS FIRST) AS Flights
  FROM on_time WHERE TailNum = 'N404ZZ' GROUP BY TailNum
), d AS (
  SELECT TailNum, max({'TailNum': TailNum, 'EngineManufacturer': EngineManufacturer, 'EngineModel': EngineModel,
        'Manufacturer': Manufacturer, 'ManufacturerYear': ManufacturerYear, 'Model': Model, 'Owner': Owner,
        'OwnerState': OwnerState, 'SerialNumber': SerialNumber}) AS Description
  FROM aircraft WHERE TailNum = 'N404ZZ' GROUP BY TailNum
), i AS (SELECT TailNum, max(Images) AS Images FROM aircraft_images WHERE TailNum = 'N404ZZ' GROUP BY TailNum),
k AS (SELECT TailNum FROM h UNION SELECT TailNum FROM d UNION SELECT TailNum FROM i)
SELECT k.TailNum, coalesce(h.Flights, []) AS Flights, d.Description, coalesce(i.Images, []::VARCHAR[]) AS Images
FROM k LEFT JOIN h ON k.TailNum = h.TailNum LEFT JOIN d ON k.TailNum = d.TailNum LEFT JOIN i ON k.TailNum = i.TailNum
