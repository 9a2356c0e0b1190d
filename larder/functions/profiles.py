"""Synthetic Brazilian user profiles, for test systems that must not hold real personal data.

Every sampled value is derived from a hash of the seed, user and field. Profiles are therefore
deterministic across runs and partitionings, and need neither a shuffle nor Python on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.values import decode

GIVEN_NAMES = """Alice Ana André Beatriz Bruno Caio Camila Carlos Clara Daniel Débora Eduardo Elisa
    Fábio Fernanda Gabriel Helena Heitor Igor Isabela João Júlia Larissa Lucas Marcos Marina
    Natália Otávio Patrícia Paulo Rafael Renata Sérgio Sofia Tiago Vitória""".split()
SURNAMES = """Almeida Alves Araújo Barbosa Barros Cardoso Carvalho Castro Conceição Costa Dias
    Duarte Farias Ferreira Freitas Gomes Gonçalves Lima Lopes Machado Martins Melo Monteiro
    Moraes Nogueira Oliveira Pereira Pinto Ribeiro Rocha Santos Silva Souza Teixeira""".split()
STREET_TYPES = "Alameda Avenida Estrada Ladeira Largo Praça Rua Travessa".split()
JOBS = """Analista Artista Assistente Cientista Dentista Economista Eletricista Fisioterapeuta
    Florista Frentista Gerente Intérprete Jornalista Motorista Nutricionista Pediatra
    Recepcionista Taxista""".split()
INDUSTRIES = "Alimentos Comércio Construções Consultoria Engenharia Logística Sistemas Tecidos".split()
LEGAL_FORMS = ("Ltda.", "S.A.", "ME")
EMAIL_HOSTS = ("caixa", "correio", "mensagem", "postal")

# Brazil's 27 state codes, each with its capital.
CAPITALS = {
    "AC": "Rio Branco",
    "AL": "Maceió",
    "AM": "Manaus",
    "AP": "Macapá",
    "BA": "Salvador",
    "CE": "Fortaleza",
    "DF": "Brasília",
    "ES": "Vitória",
    "GO": "Goiânia",
    "MA": "São Luís",
    "MG": "Belo Horizonte",
    "MS": "Campo Grande",
    "MT": "Cuiabá",
    "PA": "Belém",
    "PB": "João Pessoa",
    "PE": "Recife",
    "PI": "Teresina",
    "PR": "Curitiba",
    "RJ": "Rio de Janeiro",
    "RN": "Natal",
    "RO": "Porto Velho",
    "RR": "Boa Vista",
    "RS": "Porto Alegre",
    "SC": "Florianópolis",
    "SE": "Aracaju",
    "SP": "São Paulo",
    "TO": "Palmas",
}

MIN_AGE, MAX_AGE = 18, 70


@dataclass(frozen=True)
class _SeededSampler:
    user_id: Column
    seed: int

    def roll(self, field: str, upper_bound: Column | int) -> Column:
        hash_value = F.xxhash64(F.lit(self.seed), F.lit(field), self.user_id)
        return F.pmod(hash_value, F.lit(upper_bound)).cast("int")

    def pick(self, field: str, options: Sequence[str]) -> Column:
        return decode(self.roll(field, len(options)), options)


def generate_profile_columns(
    user_id: Column, seed: int, run_date: date
) -> dict[str, Column]:
    """Generate a profile's string columns, keyed by the business's Portuguese column names."""
    sampler = _SeededSampler(user_id, seed)
    given_name = sampler.pick("given name", GIVEN_NAMES)
    surname = sampler.pick("surname", SURNAMES)
    founder = sampler.pick("founder", SURNAMES)
    industry = sampler.pick("trade", INDUSTRIES)
    street = (
        sampler.pick("street kind", STREET_TYPES),
        sampler.pick("street", SURNAMES),
    )
    email_parts = (
        given_name,
        surname,
        sampler.roll("mailbox", 1000),
        sampler.pick("mail host", EMAIL_HOSTS),
    )
    return {
        "nome": F.concat_ws(
            " ", given_name, sampler.pick("middle name", SURNAMES), surname
        ),
        "email": _format_email("%s.%s%d@%s.example", *email_parts),
        "cpf": cpf(sampler.roll("cpf", 10**9)),
        "dt_nascimento": _generate_birth_date(sampler, run_date).cast("string"),
        "endereco": F.format_string(
            "%s %s, %d", *street, sampler.roll("house", 2000) + 1
        ),
        "cidade": sampler.pick("state", list(CAPITALS.values())),
        "estado": sampler.pick("state", list(CAPITALS)),
        "profissao": sampler.pick("job", JOBS),
        "empresa": F.concat_ws(
            " ", founder, industry, sampler.pick("legal form", LEGAL_FORMS)
        ),
        "email_empresa": _format_email(
            "%s.%s@%s-%s.example", given_name, surname, founder, industry
        ),
        "dt_carga": F.lit(f"{run_date:%Y%m%d}"),
    }


def cpf(base: Column) -> Column:
    """Format a number below 10**9 as a CPF, ``ddd.ddd.ddd-dd``, appending its two check digits."""
    digits = [F.floor(base / 10**power) % 10 for power in range(8, -1, -1)]
    for _ in range(2):
        weighted_sum = sum(
            digit * weight for weight, digit in enumerate(reversed(digits), start=2)
        )
        digits.append(weighted_sum * 10 % 11 % 10)
    return F.format_string("%d%d%d.%d%d%d.%d%d%d-%d%d", *digits)


def _generate_birth_date(sampler: _SeededSampler, run_date: date) -> Column:
    max_date = F.add_months(F.lit(run_date), -12 * MIN_AGE)
    min_date_exclusive = F.add_months(F.lit(run_date), -12 * (MAX_AGE + 1))
    return F.date_sub(
        max_date, sampler.roll("birth", F.datediff(max_date, min_date_exclusive))
    )


def _format_email(pattern: str, *parts: Column) -> Column:
    return F.translate(
        F.lower(F.format_string(pattern, *parts)), "áãçéíóõú", "aaceioou"
    )
