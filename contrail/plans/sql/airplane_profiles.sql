-- Each known tail's history, one of its aircraft records, and its photos (empty when missing).
WITH h AS (
  SELECT TailNum,
         list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum, 'Origin': Origin,
               'Dest': Dest, 'TailNum': TailNum}
              ORDER BY FlightNum NULLS FIRST, FlightDate NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST,
                       Carrier NULLS FIRST) AS Flights
  FROM on_time WHERE TailNum IS NOT NULL AND TailNum <> '' GROUP BY TailNum
), d AS (
  SELECT TailNum, max({'TailNum': TailNum, 'EngineManufacturer': EngineManufacturer, 'EngineModel': EngineModel,
        'Manufacturer': Manufacturer, 'ManufacturerYear': ManufacturerYear, 'Model': Model, 'Owner': Owner,
        'OwnerState': OwnerState, 'SerialNumber': SerialNumber}) AS Description
  FROM aircraft GROUP BY TailNum
), i AS (SELECT TailNum, max(Images) AS Images FROM aircraft_images GROUP BY TailNum)
SELECT h.TailNum, h.Flights, d.Description, coalesce(i.Images, []::VARCHAR[]) AS Images
FROM h LEFT JOIN d ON h.TailNum = d.TailNum LEFT JOIN i ON h.TailNum = i.TailNum
