SELECT * FROM {{sound_rows}} WHERE loadable
