SELECT (SELECT count(DISTINCT id) FROM cars WHERE available)::BIGINT AS available_cars,
       (SELECT count(DISTINCT id) FROM drivers WHERE available)::BIGINT AS available_drivers,
       (SELECT count(DISTINCT id) FROM car_types)::BIGINT AS car_types
