SELECT * FROM car_types
