-- Each aircraft record nested under its tail.
SELECT TailNum,
       {'TailNum': TailNum, 'EngineManufacturer': EngineManufacturer, 'EngineModel': EngineModel,
        'Manufacturer': Manufacturer, 'ManufacturerYear': ManufacturerYear, 'Model': Model, 'Owner': Owner,
        'OwnerState': OwnerState, 'SerialNumber': SerialNumber} AS Description
FROM aircraft
